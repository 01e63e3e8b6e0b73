WITH c AS (SELECT nullif(nfc_normalize(upper(nfc_normalize(regexp_replace(neighbourhood, '^\s+|\s+$', '', 'g')))), '') AS place, host_id, count(*) AS c FROM rental_listings GROUP BY ALL),
h AS (SELECT host_id, sum(c) > 1 AS multi FROM c GROUP BY host_id)
SELECT place AS neighbourhood, sum(c)::BIGINT AS listings, count(*) AS hosts, max(c) / sum(c) AS top_host_share,
       coalesce(sum(c) FILTER (multi), 0) / sum(c) AS multi_host_share, sum(c * c) / sum(c) ** 2 AS hhi
FROM c JOIN h USING (host_id) GROUP BY place
