SELECT DISTINCT neighbourhood FROM rental_listings WHERE neighbourhood IS NOT NULL ORDER BY neighbourhood
