WITH l AS (SELECT id, count(*) AS n FROM rental_listings GROUP BY id), r AS (SELECT id, count(*) AS n FROM listing_reviews GROUP BY id)
SELECT id, CASE WHEN l.n IS NULL THEN 'rental_listings' ELSE 'listing_reviews' END AS missing_from, coalesce(l.n, r.n) AS n_rows
FROM l FULL JOIN r USING (id) WHERE l.n IS NULL OR r.n IS NULL
