WITH q AS (
    SELECT room_type, count(price) AS n,
           quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
    FROM rental_listings WHERE room_type IS NOT NULL AND price IS NOT NULL GROUP BY room_type
), f AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.room_type, f.n, f.q1, f.median, f.q3, f.iqr,
       min(l.price) FILTER (WHERE l.price >= f.lo AND l.price <= f.hi) AS lower_whisker,
       max(l.price) FILTER (WHERE l.price >= f.lo AND l.price <= f.hi) AS upper_whisker,
       count(*) FILTER (WHERE l.price < f.lo OR l.price > f.hi) AS n_outliers
FROM f JOIN rental_listings AS l ON l.room_type = f.room_type AND l.price IS NOT NULL
GROUP BY f.room_type, f.n, f.q1, f.median, f.q3, f.iqr
