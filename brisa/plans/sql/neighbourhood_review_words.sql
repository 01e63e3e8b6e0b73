WITH l AS (
  SELECT id AS listing_id, nfc_normalize(upper(nfc_normalize(regexp_replace(neighbourhood, '^\s+|\s+$', '', 'g')))) AS place FROM rental_listings
), r AS (
  SELECT place, list_distinct(regexp_extract_all(lower(nfc_normalize(comments)), '\p{L}+')) AS words
  FROM (SELECT DISTINCT ON (review_id) * FROM guest_reviews) JOIN l USING (listing_id) WHERE place <> ''
), known AS (SELECT * FROM r WHERE len(words) > 0),
sizes AS (SELECT place, count(*) AS n, (SELECT count(*) FROM known) - count(*) AS m FROM known GROUP BY place),
c AS (SELECT place, word, count(*) AS a FROM (SELECT place, unnest(words) AS word FROM known) GROUP BY ALL),
t AS (SELECT word, sum(a) AS ab FROM c GROUP BY word),
z AS (
  SELECT place, word, a, a / n AS share, (ab - a) / m AS elsewhere, ab / (n + m) AS p,
         (a / n - (ab - a) / m) / sqrt(ab / (n + m) * (1 - ab / (n + m)) * (1 / n + 1 / m)) AS z
  FROM c JOIN t USING (word) JOIN sizes USING (place) WHERE ab < n + m AND m > 0
), ranked AS (SELECT *, row_number() OVER (PARTITION BY place ORDER BY z DESC, word) AS rank FROM z WHERE z > 0)
SELECT place AS neighbourhood, rank::INTEGER AS rank, word, a AS reviews, share, elsewhere AS share_elsewhere, z FROM ranked WHERE rank <= 20
