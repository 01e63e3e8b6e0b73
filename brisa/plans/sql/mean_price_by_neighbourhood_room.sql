SELECT neighbourhood, room_type, avg(price) AS mean_price, count(price) AS n_priced
FROM rental_listings WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL
GROUP BY neighbourhood, room_type
