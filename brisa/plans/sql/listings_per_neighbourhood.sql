SELECT neighbourhood, count(*) AS n_listings FROM rental_listings WHERE neighbourhood IS NOT NULL
GROUP BY neighbourhood ORDER BY n_listings DESC, neighbourhood
