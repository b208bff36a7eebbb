-- The typed entries of all sound ladder responses, each with its place by points.
SELECT *, CAST(row_number() OVER (PARTITION BY fetch_seq ORDER BY league_points DESC, entry_pos) AS INTEGER) AS place
FROM (
    SELECT fetch_seq, ladder_id, fetched_at, item, CAST(item_no - 1 AS INTEGER) AS entry_pos,
           item ->> 'puuid' AS puuid,
           coalesce(TRY_CAST(item ->> 'leaguePoints' AS INTEGER), 0) AS league_points,
           if(json_exists(item, '$.rank'), item ->> 'rank', 'N/A') AS division,
           if(json_exists(item, '$.wins'), TRY_CAST(item ->> 'wins' AS INTEGER), 0) AS wins,
           if(json_exists(item, '$.losses'), TRY_CAST(item ->> 'losses' AS INTEGER), 0) AS losses,
           if(json_exists(item, '$.veteran'), TRY_CAST(item ->> 'veteran' AS BOOLEAN), false) AS veteran,
           if(json_exists(item, '$.inactive'), TRY_CAST(item ->> 'inactive' AS BOOLEAN), false) AS inactive,
           if(json_exists(item, '$.freshBlood'), TRY_CAST(item ->> 'freshBlood' AS BOOLEAN), false) AS fresh_blood,
           if(json_exists(item, '$.hotStreak'), TRY_CAST(item ->> 'hotStreak' AS BOOLEAN), false) AS hot_streak
    FROM (
        SELECT fetch_seq, ladder_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
        FROM {{sound_ladders}}
    )
)
