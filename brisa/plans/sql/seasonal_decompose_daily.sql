WITH s AS (
    -- include: daily_series
), t AS (
    SELECT day, price AS observed,
           CASE WHEN count(price) OVER w7 = 7 THEN avg(price) OVER w7 END AS trend,
           (row_number() OVER (ORDER BY day) - 1) % 7 AS phase
    FROM s WINDOW w7 AS (ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), pm AS (
    SELECT phase, avg(observed - trend) AS m FROM t GROUP BY phase
), seas AS (
    SELECT phase, m - avg(m) OVER () AS seasonal FROM pm
)
SELECT t.day, t.observed, t.trend, seas.seasonal, t.observed - t.trend - seas.seasonal AS resid
FROM t JOIN seas USING (phase)
