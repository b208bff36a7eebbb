WITH watched AS (
    SELECT puuid FROM players QUALIFY row_number() OVER (PARTITION BY ladder_id ORDER BY leaderboard_rank, puuid) <= 3
),
teams AS (
    SELECT match_id, win, count(*) AS size, coalesce(sum(kills), 0)::BIGINT AS kills
    FROM participant_stats
    GROUP BY match_id, win
)
SELECT recent.*, own.size AS team_size, own.kills AS team_kills,
       if(recent.win IS NULL, NULL, coalesce(other.kills, 0)) AS opponent_kills,
       (coalesce(recent.kills, 0)::BIGINT + coalesce(recent.assists, 0)) / nullif(own.kills, 0) AS kill_participation
FROM {{recent_matches_per_player}} recent
LEFT JOIN teams own ON own.match_id = recent.match_id AND own.win = recent.win
LEFT JOIN teams other ON other.match_id = recent.match_id AND other.win <> recent.win
WHERE recent.puuid IN (FROM watched)
