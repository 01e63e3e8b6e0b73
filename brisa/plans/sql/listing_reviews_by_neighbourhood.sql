WITH repaired AS (
    -- include: repaired_listings
), latest AS (
    SELECT id, number_of_reviews, review_scores_rating FROM (
        SELECT id, number_of_reviews, review_scores_rating,
               row_number() OVER (
                   PARTITION BY id
                   ORDER BY snapshot_at DESC NULLS LAST, number_of_reviews DESC NULLS LAST,
                            review_scores_rating DESC NULLS LAST) AS rn
        FROM listing_reviews WHERE id IS NOT NULL
    ) WHERE rn = 1
)
SELECT r.neighbourhood,
       count(*) AS n_listings,
       count(*) FILTER (WHERE v.number_of_reviews > 0) AS n_reviewed,
       coalesce(sum(v.number_of_reviews), 0) AS total_reviews,
       avg(v.review_scores_rating) AS mean_rating,
       avg(r.price) AS mean_price
FROM repaired AS r LEFT JOIN latest AS v ON r.id = v.id
WHERE r.neighbourhood IS NOT NULL
GROUP BY r.neighbourhood
