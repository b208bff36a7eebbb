WITH writes AS {{participant_rows}}, facts AS {{net_writes}}
FROM {{champion_report}}
