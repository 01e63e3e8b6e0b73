SELECT l.id, l.price, count(o.id) AS n_nearby, median(o.price) AS median_nearby,
       CASE WHEN l.price IS NOT NULL THEN count(o.id) FILTER (o.price < l.price) END AS n_cheaper
FROM rental_listings l LEFT JOIN rental_listings o
  ON l.room_type = o.room_type AND l.id <> o.id AND o.price IS NOT NULL
  AND 2 * 6371000 * asin(sqrt(sin(radians(o.latitude - l.latitude) / 2) ** 2
      + cos(radians(l.latitude)) * cos(radians(o.latitude)) * sin(radians(o.longitude - l.longitude) / 2) ** 2)) <= 500
GROUP BY l.id, l.price
