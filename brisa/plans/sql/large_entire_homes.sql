SELECT * FROM rental_listings WHERE room_type = 'Entire home/apt' AND accommodates = 11
