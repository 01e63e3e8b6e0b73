WITH daily AS (
    SELECT CAST(sold_at AS DATE) AS day, coalesce(sum(price), 0.0) AS price
    FROM purchases WHERE sold_at IS NOT NULL GROUP BY 1
), span AS (
    SELECT min(day) AS lo, max(day) AS hi FROM daily
), days AS (
    SELECT CAST(d AS DATE) AS day FROM span, generate_series(lo, hi, INTERVAL 1 DAY) AS t(d)
), s AS (
    SELECT days.day, coalesce(daily.price, 0.0) AS price FROM days LEFT JOIN daily USING (day)
),
-- include: national_holidays
SELECT
    day,
    price,
    CASE WHEN count(price) OVER w2 = 2 THEN avg(price) OVER w2 END AS price_rm_2,
    CASE WHEN count(price) OVER w3 = 3 THEN avg(price) OVER w3 END AS price_rm_3,
    CASE WHEN count(price) OVER w5 = 5 THEN avg(price) OVER w5 END AS price_rm_5,
    CASE WHEN count(price) OVER w7 = 7 THEN avg(price) OVER w7 END AS price_rm_7,
    lag(price, 2) OVER w AS price_lag_2,
    lag(price, 3) OVER w AS price_lag_3,
    lag(price, 5) OVER w AS price_lag_5,
    lag(price, 7) OVER w AS price_lag_7,
    CAST(day_of_month_v AS INT) AS day_of_month,
    CAST(month_v AS INT) AS month,
    CAST(isodow_v - 1 AS INT) AS day_of_week,
    is_holiday
FROM (
    SELECT s.day, s.price, dayofmonth(s.day) AS day_of_month_v, month(s.day) AS month_v,
           isodow(s.day) AS isodow_v, h.holiday IS NOT NULL AS is_holiday
    FROM s LEFT JOIN holidays AS h ON s.day = h.holiday
) AS x
WINDOW w AS (ORDER BY day),
       w2 AS (ORDER BY day ROWS BETWEEN 1 PRECEDING AND CURRENT ROW),
       w3 AS (ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w5 AS (ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w7 AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
