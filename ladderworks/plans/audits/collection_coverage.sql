WITH sightings AS (
    SELECT ladder_id, puuid, fetched_at, fetch_seq, wins::BIGINT + losses AS games
    FROM {{ladder_entries}}
    WHERE puuid IS NOT NULL AND (item ->> 'wins') IS NOT NULL AND (item ->> 'losses') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_seq, puuid ORDER BY entry_pos) = 1
),
spans AS (
    SELECT ladder_id, puuid, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
           last(games ORDER BY fetched_at, fetch_seq) - first(games ORDER BY fetched_at, fetch_seq) AS ladder_games
    FROM sightings GROUP BY ladder_id, puuid HAVING first_seen_at <> last_seen_at
),
plays AS (SELECT DISTINCT match_id, puuid, started_at FROM {{participant_rows}} WHERE is_first)
SELECT s.*, count(match_id) AS collected_games, if(ladder_games > 0, count(match_id) / ladder_games, NULL) AS coverage
FROM spans s LEFT JOIN plays p ON p.puuid = s.puuid AND started_at > first_seen_at AND started_at <= last_seen_at
GROUP BY ladder_id, s.puuid, first_seen_at, last_seen_at, ladder_games
