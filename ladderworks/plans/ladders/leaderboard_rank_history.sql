WITH seats AS (
    SELECT *, dense_rank() OVER (PARTITION BY ladder_id ORDER BY fetch_seq) AS board_no,
           row_number() OVER (PARTITION BY ladder_id, puuid, leaderboard_rank ORDER BY fetch_seq) AS held_no
    FROM {{ladder_places}}
    WHERE reject_reason IS NULL
),
runs AS (
    SELECT ladder_id, puuid, leaderboard_rank, min(fetch_seq) AS from_seq, arg_min(fetched_at, fetch_seq) AS valid_from,
           max(board_no) + 1 AS board_no, count(*) AS snapshot_count
    FROM seats
    GROUP BY ladder_id, puuid, leaderboard_rank, seats.board_no - held_no
)
SELECT ladder_id, puuid, from_seq, leaderboard_rank, valid_from, fetch_seq AS to_seq, fetched_at AS valid_to,
       snapshot_count
FROM runs LEFT JOIN (SELECT DISTINCT ladder_id, board_no, fetch_seq, fetched_at FROM seats) USING (ladder_id, board_no)
