WITH long AS (
    SELECT room_type, c.column_name, c.v
    FROM rental_listings, LATERAL (VALUES ('bathrooms', bathrooms), ('bedrooms', bedrooms), ('beds', beds)) AS c(column_name, v)
    WHERE room_type IS NOT NULL
), counts AS (
    SELECT room_type, column_name, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY 1, 2, 3
), groups AS (
    SELECT DISTINCT room_type, column_name FROM long
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY room_type, column_name ORDER BY n DESC, v) AS rn FROM counts
)
SELECT g.room_type, g.column_name, r.v AS mode_value, coalesce(r.n, 0) AS n_mode
FROM groups AS g LEFT JOIN ranked AS r
    ON g.room_type = r.room_type AND g.column_name = r.column_name AND r.rn = 1
