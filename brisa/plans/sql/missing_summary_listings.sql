WITH counts AS (
    UNPIVOT (
        SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE host_id IS NULL) AS host_id,
               count(*) FILTER (WHERE name IS NULL) AS name, count(*) FILTER (WHERE neighbourhood IS NULL) AS neighbourhood,
               count(*) FILTER (WHERE room_type IS NULL) AS room_type, count(*) FILTER (WHERE accommodates IS NULL) AS accommodates,
               count(*) FILTER (WHERE bathrooms IS NULL) AS bathrooms, count(*) FILTER (WHERE bedrooms IS NULL) AS bedrooms,
               count(*) FILTER (WHERE beds IS NULL) AS beds, count(*) FILTER (WHERE price IS NULL) AS price,
               count(*) FILTER (WHERE minimum_nights IS NULL) AS minimum_nights, count(*) FILTER (WHERE latitude IS NULL) AS latitude,
               count(*) FILTER (WHERE longitude IS NULL) AS longitude, count(*) FILTER (WHERE scraped_at IS NULL) AS scraped_at
        FROM rental_listings
    ) ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT column_name, missing, (SELECT count(*) FROM rental_listings) AS total,
       100.0 * missing / (SELECT count(*) FROM rental_listings) AS percent
FROM counts
