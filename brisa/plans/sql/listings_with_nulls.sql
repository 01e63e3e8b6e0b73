SELECT * FROM rental_listings
WHERE id IS NULL OR host_id IS NULL OR name IS NULL OR neighbourhood IS NULL OR room_type IS NULL
   OR accommodates IS NULL OR bathrooms IS NULL OR bedrooms IS NULL OR beds IS NULL OR price IS NULL
   OR minimum_nights IS NULL OR latitude IS NULL OR longitude IS NULL OR scraped_at IS NULL
