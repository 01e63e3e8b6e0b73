WITH s AS (
    -- include: daily_series
)
SELECT count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
       quantile_cont(price, 0.10) AS p10, quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.50) AS p50,
       quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.90) AS p90, quantile_cont(price, 0.95) AS p95,
       max(price) AS max
FROM s
