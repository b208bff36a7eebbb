WITH writes AS {{participant_rows}}
FROM {{upserted_facts}}
