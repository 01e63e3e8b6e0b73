WITH r0 AS (
    SELECT * REPLACE (round_even(bathrooms, 0) AS bathrooms) FROM rental_listings
), a1 AS (
    SELECT * REPLACE (
        CASE WHEN room_type = 'Entire home/apt' AND bathrooms < 1 THEN 1.0 ELSE bathrooms END AS bathrooms)
    FROM r0
), a2 AS (
    SELECT * REPLACE (
        CASE WHEN room_type = 'Entire home/apt' AND (bedrooms < 1 OR beds < 1) THEN 0.0 ELSE bedrooms END AS bedrooms,
        CASE WHEN room_type = 'Entire home/apt' AND (bedrooms < 1 OR beds < 1) THEN 0.0 ELSE beds END AS beds)
    FROM a1
), a3 AS (
    SELECT * REPLACE (
        CASE WHEN room_type = 'Private room' AND bedrooms IS NULL THEN 1.0 ELSE bedrooms END AS bedrooms)
    FROM a2
), a4 AS (
    SELECT * REPLACE (
        CASE WHEN room_type = 'Shared room' AND bedrooms IS NULL THEN 0.0 ELSE bathrooms END AS bathrooms,
        CASE WHEN room_type = 'Shared room' AND bedrooms IS NULL THEN 0.0 ELSE bedrooms END AS bedrooms,
        CASE WHEN room_type = 'Shared room' AND bedrooms IS NULL THEN 0.0 ELSE beds END AS beds)
    FROM a3
), bath_counts AS (
    SELECT room_type, bathrooms AS v, count(*) AS n FROM a4 WHERE bathrooms IS NOT NULL GROUP BY 1, 2
), bed_counts AS (
    SELECT room_type, bedrooms AS v, count(*) AS n FROM a4 WHERE bedrooms IS NOT NULL GROUP BY 1, 2
), modes AS (
    SELECT t.room_type,
        (SELECT v FROM bath_counts AS b WHERE b.room_type = t.room_type ORDER BY n DESC, v LIMIT 1) AS mode_bath,
        (SELECT v FROM bed_counts AS b WHERE b.room_type = t.room_type ORDER BY n DESC, v LIMIT 1) AS mode_bed
    FROM (SELECT DISTINCT room_type FROM a4) AS t
), b1 AS (
    SELECT a4.* REPLACE (
        CASE WHEN a4.room_type IN ('Entire home/apt', 'Private room', 'Hotel room')
             THEN coalesce(a4.bathrooms, m.mode_bath) ELSE a4.bathrooms END AS bathrooms,
        CASE WHEN a4.room_type IN ('Entire home/apt', 'Hotel room')
             THEN coalesce(a4.bedrooms, m.mode_bed) ELSE a4.bedrooms END AS bedrooms,
        CASE WHEN a4.room_type IN ('Entire home/apt', 'Private room', 'Hotel room')
             THEN coalesce(a4.beds, CAST(ceil(a4.accommodates / 2.0) AS DOUBLE)) ELSE a4.beds END AS beds)
    FROM a4 LEFT JOIN modes AS m ON a4.room_type = m.room_type
), b2 AS (
    SELECT * REPLACE (
        CASE WHEN room_type = 'Hotel room' AND bathrooms < 1 THEN 1.0 ELSE bathrooms END AS bathrooms)
    FROM b1
), m1 AS (
    SELECT room_type, neighbourhood, avg(price) AS m FROM b2
    WHERE price IS NOT NULL AND room_type IS NOT NULL AND neighbourhood IS NOT NULL GROUP BY 1, 2
), p1 AS (
    SELECT b2.* REPLACE (coalesce(b2.price, m1.m) AS price)
    FROM b2 LEFT JOIN m1 ON b2.room_type = m1.room_type AND b2.neighbourhood = m1.neighbourhood
), m2 AS (
    SELECT room_type, avg(price) AS m FROM p1 WHERE price IS NOT NULL AND room_type IS NOT NULL GROUP BY 1
)
SELECT p1.* REPLACE (coalesce(p1.price, m2.m) AS price)
FROM p1 LEFT JOIN m2 ON p1.room_type = m2.room_type
