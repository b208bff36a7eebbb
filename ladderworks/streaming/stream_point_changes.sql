SELECT fetch_seq, puuid, ladder_id, fetched_at,
       lag(league_points) OVER (PARTITION BY ladder_id, puuid ORDER BY fetch_seq) AS old_points,
       league_points AS new_points, CAST(new_points AS BIGINT) - old_points AS points_change
FROM (
    FROM {{ladder_entries}}
    WHERE puuid IS NOT NULL AND (item ->> 'leaguePoints') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_seq, puuid ORDER BY entry_pos) = 1
)
QUALIFY points_change <> 0
