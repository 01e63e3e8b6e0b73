WITH repaired AS (
    -- include: repaired_listings
), pairs AS (
    SELECT o.room_type, c.column_name, c.before, c.after
    FROM rental_listings AS o JOIN repaired AS r ON o.id = r.id,
    LATERAL (VALUES ('bathrooms', o.bathrooms, r.bathrooms), ('bedrooms', o.bedrooms, r.bedrooms),
                    ('beds', o.beds, r.beds), ('price', o.price, r.price)) AS c(column_name, before, after)
    WHERE o.room_type IS NOT NULL
)
SELECT room_type, column_name,
       count(*) FILTER (WHERE before IS NULL) AS nulls_before,
       count(*) FILTER (WHERE after IS NULL) AS nulls_after,
       count(*) FILTER (WHERE before IS DISTINCT FROM after) AS n_changed
FROM pairs GROUP BY room_type, column_name
