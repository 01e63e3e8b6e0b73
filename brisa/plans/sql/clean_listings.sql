WITH repaired AS (
    -- include: repaired_listings
)
SELECT r.id, r.host_id, r.neighbourhood, r.room_type, r.accommodates,
       CAST(trunc(r.bathrooms) AS BIGINT) AS bathrooms, CAST(trunc(r.bedrooms) AS BIGINT) AS bedrooms,
       CAST(trunc(r.beds) AS BIGINT) AS beds, r.price, v.number_of_reviews, v.review_scores_rating
FROM repaired AS r JOIN listing_reviews AS v ON r.id = v.id
