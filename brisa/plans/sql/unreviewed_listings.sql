SELECT l.id, l.host_id, l.name, l.neighbourhood, l.room_type, l.price, l.scraped_at, r.snapshot_at
FROM rental_listings l JOIN listing_reviews r ON l.id = r.id AND r.number_of_reviews = 0
