WITH s AS (
    -- include: channel_series
), m AS (
    SELECT channel_fixed, max(day) AS last_day, avg(price) AS fitted_mean FROM s GROUP BY channel_fixed
)
SELECT channel_fixed, CAST(last_day + INTERVAL (k) DAY AS DATE) AS day, fitted_mean AS forecast
FROM m, range(1, 61) AS t(k)
