WITH p AS (SELECT DISTINCT ON (source_file, sheet_row) * FROM purchases WHERE sold_at IS NOT NULL),
v AS (
  SELECT customer_id, segment, updated_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST, source_file NULLS FIRST, sheet_row NULLS FIRST) AS version
  FROM buyers WHERE customer_id IS NOT NULL
), s AS (
  SELECT p.source_file, p.sheet_row, any_value(date_trunc('month', p.sold_at)::DATE) AS month, any_value(p.price) AS price,
         coalesce(max({'version': version, 'segment': segment}) FILTER (updated_at IS NULL OR updated_at <= sold_at),
                  min({'version': version, 'segment': segment})).segment AS segment_then,
         max({'version': version, 'segment': segment}).segment AS segment_now
  FROM p LEFT JOIN v USING (customer_id) GROUP BY p.source_file, p.sheet_row
), views AS (
  SELECT month, segment_then AS segment, 1 AS sales_then, price AS revenue_then, 0 AS sales_now, 0 AS revenue_now FROM s
  UNION ALL SELECT month, segment_now, 0, 0, 1, price FROM s
)
SELECT month, segment, sum(sales_then)::BIGINT AS sales_then, coalesce(sum(revenue_then), 0)::DOUBLE AS revenue_then,
       sum(sales_now)::BIGINT AS sales_now, coalesce(sum(revenue_now), 0)::DOUBLE AS revenue_now
FROM views GROUP BY month, segment
