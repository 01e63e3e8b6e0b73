    SELECT days.day, coalesce(daily.price, 0.0) AS price
    FROM (
        SELECT CAST(d AS DATE) AS day
        FROM (SELECT min(CAST(sold_at AS DATE)) AS lo, max(CAST(sold_at AS DATE)) AS hi FROM purchases) AS span,
             generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(d)
    ) AS days
    LEFT JOIN (
        SELECT CAST(sold_at AS DATE) AS day, coalesce(sum(price), 0.0) AS price
        FROM purchases WHERE sold_at IS NOT NULL GROUP BY 1
    ) AS daily USING (day)
