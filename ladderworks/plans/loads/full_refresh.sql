WITH leaderboards AS {{leaderboard_refresh}},
writes AS (FROM {{participant_rows}} WHERE match_ref IN (SELECT match_ref FROM {{seed_refs}}))
FROM {{upserted_facts}}
