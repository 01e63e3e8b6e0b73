WITH q AS (
    SELECT room_type, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
    FROM rental_listings WHERE room_type IS NOT NULL AND price IS NOT NULL GROUP BY room_type
)
SELECT l.id, l.room_type, l.price, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM rental_listings AS l JOIN q ON l.room_type = q.room_type
WHERE l.price < q.q1 - 1.5 * (q.q3 - q.q1) OR l.price > q.q3 + 1.5 * (q.q3 - q.q1)
