SELECT match_ref, puuid, fetch_seq, fetched_at, history_pos
FROM {{listed_refs}}
WHERE history_pos < 10
QUALIFY row_number() OVER (PARTITION BY match_ref ORDER BY fetch_seq, history_pos) = 1
