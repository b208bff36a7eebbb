WITH writes AS {{batch_writes}}
FROM {{upserted_facts}}
