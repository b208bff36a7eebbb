WITH facts AS {{participant_upsert}}
FROM {{champion_report}}
