WITH s AS (
    SELECT room_type,
           avg(accommodates) AS m_a, stddev_pop(accommodates) AS s_a,
           avg(bathrooms) AS m_ba, stddev_pop(bathrooms) AS s_ba,
           avg(bedrooms) AS m_be, stddev_pop(bedrooms) AS s_be,
           avg(beds) AS m_b, stddev_pop(beds) AS s_b,
           avg(price) AS m_p, stddev_pop(price) AS s_p
    FROM rental_listings WHERE room_type IS NOT NULL GROUP BY room_type
)
SELECT l.id, l.room_type,
       CASE WHEN l.accommodates IS NULL THEN NULL WHEN s.s_a = 0 THEN 0.0 ELSE (l.accommodates - s.m_a) / s.s_a END AS z_accommodates,
       CASE WHEN l.bathrooms IS NULL THEN NULL WHEN s.s_ba = 0 THEN 0.0 ELSE (l.bathrooms - s.m_ba) / s.s_ba END AS z_bathrooms,
       CASE WHEN l.bedrooms IS NULL THEN NULL WHEN s.s_be = 0 THEN 0.0 ELSE (l.bedrooms - s.m_be) / s.s_be END AS z_bedrooms,
       CASE WHEN l.beds IS NULL THEN NULL WHEN s.s_b = 0 THEN 0.0 ELSE (l.beds - s.m_b) / s.s_b END AS z_beds,
       CASE WHEN l.price IS NULL THEN NULL WHEN s.s_p = 0 THEN 0.0 ELSE (l.price - s.m_p) / s.s_p END AS z_price
FROM rental_listings AS l JOIN s ON l.room_type = s.room_type
