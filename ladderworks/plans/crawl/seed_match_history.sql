WITH leaderboards AS (FROM players)
SELECT puuid, history_pos, match_ref, fetch_seq FROM {{seed_refs}}
