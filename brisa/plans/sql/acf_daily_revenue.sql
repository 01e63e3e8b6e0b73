WITH s AS (
    -- include: daily_series
), c AS (
    SELECT day, price - avg(price) OVER () AS d, count(*) OVER () AS n FROM s
), l AS (
    SELECT c.n, k, c.d * lag(c.d, CAST(k AS INT)) OVER (PARTITION BY k ORDER BY day) AS p, c.d * c.d AS sq
    FROM c, range(0, 14) AS t(k)
), r AS (
    SELECT k AS lag, any_value(n) AS n,
           CASE WHEN sum(sq) > 0 THEN coalesce(sum(CASE WHEN k = 0 THEN sq ELSE p END), 0) / sum(sq) END AS acf
    FROM l GROUP BY k
), b AS (
    SELECT lag, n, acf,
           coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf ELSE 0 END)
                    OVER (ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
    FROM r WHERE lag < n
)
SELECT CAST(lag AS INT) AS lag, acf,
       acf - CASE WHEN lag = 0 THEN 0 ELSE 1.959964 * sqrt((1 + 2 * prior) / n) END AS lower,
       acf + CASE WHEN lag = 0 THEN 0 ELSE 1.959964 * sqrt((1 + 2 * prior) / n) END AS upper
FROM b
