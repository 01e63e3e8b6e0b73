SELECT concat(
        CASE WHEN id IS NULL THEN '1' ELSE '0' END, CASE WHEN host_id IS NULL THEN '1' ELSE '0' END,
        CASE WHEN name IS NULL THEN '1' ELSE '0' END, CASE WHEN neighbourhood IS NULL THEN '1' ELSE '0' END,
        CASE WHEN room_type IS NULL THEN '1' ELSE '0' END, CASE WHEN accommodates IS NULL THEN '1' ELSE '0' END,
        CASE WHEN bathrooms IS NULL THEN '1' ELSE '0' END, CASE WHEN bedrooms IS NULL THEN '1' ELSE '0' END,
        CASE WHEN beds IS NULL THEN '1' ELSE '0' END, CASE WHEN price IS NULL THEN '1' ELSE '0' END,
        CASE WHEN minimum_nights IS NULL THEN '1' ELSE '0' END, CASE WHEN latitude IS NULL THEN '1' ELSE '0' END,
        CASE WHEN longitude IS NULL THEN '1' ELSE '0' END, CASE WHEN scraped_at IS NULL THEN '1' ELSE '0' END
    ) AS pattern,
    count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id
FROM rental_listings GROUP BY pattern
