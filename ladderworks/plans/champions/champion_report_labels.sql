-- printf sends exact halves to the even digit; a nudge far below the fourth decimal sends them upward.
SELECT * EXCLUDE (rate), printf('%.2f%%', if(rate * 8 = floor(rate * 8), rate + 1e-9, rate)) AS win_rate_label
FROM (SELECT *, CAST(win_rate AS DOUBLE) AS rate FROM {{champion_stats}})
