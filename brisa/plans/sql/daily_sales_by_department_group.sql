WITH shares AS (
    SELECT department, count(*) * 1.0 / sum(count(*)) OVER () AS share
    FROM purchases WHERE department IS NOT NULL GROUP BY department
), common AS (
    SELECT department FROM shares WHERE share > 0.04
), grouped AS (
    SELECT coalesce(c.department, 'Outros') AS department_group, p.sold_at, p.price
    FROM purchases AS p LEFT JOIN common AS c ON p.department = c.department
    WHERE p.sold_at IS NOT NULL
), daily AS (
    SELECT department_group, CAST(sold_at AS DATE) AS day, coalesce(sum(price), 0.0) AS price
    FROM grouped GROUP BY 1, 2
), days AS (
    SELECT span.department_group, CAST(d AS DATE) AS day
    FROM (SELECT department_group, min(day) AS lo, max(day) AS hi FROM daily GROUP BY 1) AS span,
         generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(d)
), s AS (
    SELECT days.department_group, days.day, coalesce(daily.price, 0.0) AS price
    FROM days LEFT JOIN daily USING (department_group, day)
),
-- include: national_holidays
SELECT
    department_group,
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
    CAST(isodow(day) - 1 AS INT) AS day_of_week,
    is_holiday
FROM (
    SELECT s.*, h.holiday IS NOT NULL AS is_holiday FROM s LEFT JOIN holidays AS h ON s.day = h.holiday
) AS x
WINDOW w AS (PARTITION BY department_group ORDER BY day),
       w2 AS (PARTITION BY department_group ORDER BY day ROWS BETWEEN 1 PRECEDING AND CURRENT ROW),
       w3 AS (PARTITION BY department_group ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w5 AS (PARTITION BY department_group ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w7 AS (PARTITION BY department_group ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
