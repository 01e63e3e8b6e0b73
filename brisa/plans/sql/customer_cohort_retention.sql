WITH rows AS (
  SELECT DISTINCT ON (source_file, sheet_row) * FROM purchases WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL
), m AS (
  SELECT customer_id, date_trunc('month', sold_at)::DATE AS month, coalesce(sum(price), 0) AS revenue FROM rows GROUP BY ALL
), f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_size, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM m)) + 1))::INTEGER AS months_since FROM sizes
), active AS (
  SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, count(*) AS active, sum(revenue) AS revenue
  FROM m JOIN f USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, coalesce(active, 0) AS active_customers,
       coalesce(active, 0) / cohort_size AS retention, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN active USING (cohort_month, months_since)
