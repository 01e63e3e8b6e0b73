SELECT neighbourhood, room_type,
       avg(CASE WHEN accommodates > 0 THEN price / accommodates END) AS mean_price_per_guest,
       count(*) AS n_listings
FROM rental_listings WHERE neighbourhood IS NOT NULL AND room_type IS NOT NULL
GROUP BY neighbourhood, room_type
