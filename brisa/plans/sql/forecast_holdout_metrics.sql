WITH s AS (
    -- include: daily_series
), r AS (
    SELECT *, row_number() OVER (ORDER BY day DESC) <= 60 AS is_test FROM s
), p AS (
    SELECT avg(price) AS pred FROM r WHERE NOT is_test
)
SELECT count(*) FILTER (WHERE NOT is_test) AS n_train,
       count(*) FILTER (WHERE is_test) AS n_test,
       avg(abs(price - pred)) FILTER (WHERE is_test) AS mae,
       sqrt(avg((price - pred) * (price - pred)) FILTER (WHERE is_test)) AS rmse,
       100.0 * avg(abs(price - pred) / abs(price)) FILTER (WHERE is_test AND price <> 0) AS mape
FROM r, p
