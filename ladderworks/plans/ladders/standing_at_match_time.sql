SELECT match_id, p.puuid, started_at, ladder_id, league_points AS lp, place AS ladder_rank, fetched_at AS seen_at
FROM (
    SELECT DISTINCT match_id, puuid, started_at
    FROM {{participant_rows}}
    WHERE is_first AND started_at IS NOT NULL AND puuid IS NOT NULL
) p
LEFT JOIN {{ladder_entries}} e ON p.puuid = e.puuid AND fetched_at <= started_at
QUALIFY row_number() OVER (PARTITION BY match_id, p.puuid ORDER BY fetched_at DESC, fetch_seq DESC, place) = 1
