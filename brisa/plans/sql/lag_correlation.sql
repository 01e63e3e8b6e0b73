WITH s AS (
    -- include: daily_series
), l AS (
    SELECT k, price AS y, lag(price, CAST(k AS INT)) OVER (PARTITION BY k ORDER BY day) AS x
    FROM s, range(1, 14) AS t(k)
), m AS (
    SELECT k, covar_pop(y, x) AS c, var_pop(y) FILTER (WHERE x IS NOT NULL) AS vy, var_pop(x) AS vx, count(x) AS n
    FROM l GROUP BY k
)
SELECT CAST(k AS INT) AS lag, CASE WHEN n >= 2 AND vy > 0 AND vx > 0 THEN c / sqrt(vy * vx) END AS corr,
       n AS n_pairs
FROM m
