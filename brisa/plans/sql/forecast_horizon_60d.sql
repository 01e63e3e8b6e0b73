WITH s AS (
    -- include: daily_series
), m AS (
    SELECT max(day) AS last_day, avg(price) AS fitted_mean FROM s
)
SELECT CAST(last_day + INTERVAL (k) DAY AS DATE) AS day, fitted_mean AS forecast
FROM m, range(1, 61) AS t(k)
