WITH s AS (
    -- include: channel_series
)
SELECT channel_fixed, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day, avg(price) AS fitted_mean
FROM s GROUP BY channel_fixed
