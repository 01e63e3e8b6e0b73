WITH rows AS (
  SELECT DISTINCT ON (source_file, sheet_row) *, date_trunc('month', sold_at)::DATE AS month FROM purchases WHERE sold_at IS NOT NULL
), firsts AS (
  SELECT DISTINCT ON (customer_id) customer_id, segment FROM buyers WHERE customer_id IS NOT NULL ORDER BY customer_id, source_file, sheet_row
), long AS (
  SELECT r.*, d.dimension, nullif(nfc_normalize(upper(nfc_normalize(regexp_replace(d.raw, '^\s+|\s+$', '', 'g')))), '') AS v
  FROM rows r LEFT JOIN firsts f USING (customer_id), LATERAL (VALUES
    ('total', NULL), ('brand', r.brand), ('channel', r.channel), ('state', split_part(r.state, ',', 1)), ('department', r.department), ('segment', f.segment)
  ) d(dimension, raw)
), panel AS (
  SELECT month, dimension, CASE WHEN dimension = 'channel' AND v = 'MOBIL' THEN 'MOBILE' ELSE v END AS value,
         count(DISTINCT purchase_id) AS purchases, count(DISTINCT customer_id) AS customers,
         coalesce(sum(price), 0) AS revenue, coalesce(sum(price_with_freight - price), 0) AS freight
  FROM long GROUP BY ALL
)
SELECT p.*, b.revenue AS previous_revenue
FROM panel p LEFT JOIN panel b ON b.month = p.month - INTERVAL 1 MONTH AND b.dimension = p.dimension AND b.value IS NOT DISTINCT FROM p.value
