    SELECT days.state_code, days.day, coalesce(daily.price, 0.0) AS price
    FROM (
        SELECT span.state_code, CAST(d AS DATE) AS day
        FROM (
            SELECT CASE WHEN strpos(state, ',') = 0 THEN state ELSE substr(state, 1, strpos(state, ',') - 1) END AS state_code,
                   min(CAST(sold_at AS DATE)) AS lo, max(CAST(sold_at AS DATE)) AS hi
            FROM purchases WHERE state IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1
        ) AS span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) AS t(d)
    ) AS days
    LEFT JOIN (
        SELECT CASE WHEN strpos(state, ',') = 0 THEN state ELSE substr(state, 1, strpos(state, ',') - 1) END AS state_code,
               CAST(sold_at AS DATE) AS day, coalesce(sum(price), 0.0) AS price
        FROM purchases WHERE state IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1, 2
    ) AS daily USING (state_code, day)
