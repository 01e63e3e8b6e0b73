WITH s AS (
    -- include: state_series
)
SELECT state_code, day, price,
       CASE WHEN count(price) OVER w7 = 7 THEN avg(price) OVER w7 END AS price_rm_7,
       lag(price, 7) OVER w AS price_lag_7
FROM s
WINDOW w AS (PARTITION BY state_code ORDER BY day),
       w7 AS (PARTITION BY state_code ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
