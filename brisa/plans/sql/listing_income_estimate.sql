WITH r AS (SELECT DISTINCT ON (review_id) * FROM guest_reviews),
c AS (SELECT listing_id AS id, count(*) AS reviews FROM r WHERE reviewed_on > (SELECT max(reviewed_on) FROM r) - 365 GROUP BY listing_id),
n AS (
  SELECT id, coalesce(reviews, 0) AS reviews, least(2.0 * coalesce(reviews, 0) * greatest(3, coalesce(minimum_nights, 3)), 255.5)::DOUBLE AS nights, price
  FROM rental_listings LEFT JOIN c USING (id)
)
SELECT id, reviews, nights, CASE WHEN price <> 99999 THEN nights * price END AS income FROM n
