WITH facts AS (FROM participant_stats)
FROM {{champion_report}}
