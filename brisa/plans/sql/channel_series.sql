    SELECT days.channel_fixed, days.day, coalesce(daily.price, 0.0) AS price
    FROM (
        SELECT span.channel_fixed, CAST(d AS DATE) AS day
        FROM (
            SELECT CASE WHEN channel = 'Mobil' THEN 'Mobile' ELSE channel END AS channel_fixed,
                   min(CAST(sold_at AS DATE)) AS lo, max(CAST(sold_at AS DATE)) AS hi
            FROM purchases WHERE channel IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1
        ) AS span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(d)
    ) AS days
    LEFT JOIN (
        SELECT CASE WHEN channel = 'Mobil' THEN 'Mobile' ELSE channel END AS channel_fixed,
               CAST(sold_at AS DATE) AS day, coalesce(sum(price), 0.0) AS price
        FROM purchases WHERE channel IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1, 2
    ) AS daily USING (channel_fixed, day)
