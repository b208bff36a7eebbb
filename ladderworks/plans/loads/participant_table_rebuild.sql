WITH writes AS {{participant_rows}}
FROM {{net_writes}}
