WITH current_entries AS (FROM {{ladder_entries}} QUALIFY fetch_seq = max(fetch_seq) OVER (PARTITION BY ladder_id))
SELECT puuid, ladder_id, league_points,
       row_number() OVER (ORDER BY league_points DESC, ladder_id, entry_pos) AS overall_rank,
       100 * cume_dist() OVER (ORDER BY league_points DESC) AS top_percent
FROM (
    FROM current_entries
    WHERE puuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY league_points DESC, ladder_id, entry_pos) = 1
)
