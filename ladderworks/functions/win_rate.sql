-- 100 * win_count / play_count, half up to four decimals.
CAST((2000000 * win_count + play_count) // nullif(2 * play_count, 0) * 0.0001 AS DECIMAL(7, 4))
