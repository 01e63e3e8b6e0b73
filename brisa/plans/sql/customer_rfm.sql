WITH rows AS (
  SELECT DISTINCT ON (source_file, sheet_row) * FROM purchases WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL
), c AS (
  SELECT customer_id, max(sold_at::DATE) AS last_day, count(DISTINCT purchase_id) AS frequency,
         round(coalesce(sum(price), 0), 2) AS monetary
  FROM rows GROUP BY customer_id
), n AS (SELECT count(*) AS n, max(last_day) AS latest FROM c)
SELECT customer_id, last_day, (latest - last_day)::INTEGER AS recency_days, frequency, monetary,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INTEGER AS m_score
FROM c, n
