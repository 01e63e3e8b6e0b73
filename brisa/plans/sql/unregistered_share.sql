WITH marked AS (
    SELECT p.price,
           NOT EXISTS (SELECT 1 FROM buyers AS b WHERE b.customer_id IS NOT DISTINCT FROM p.customer_id) AS unreg
    FROM purchases AS p
), agg AS (
    SELECT count(*) AS n_rows, count(*) FILTER (WHERE unreg) AS n_unregistered,
           coalesce(sum(price), 0.0) AS revenue,
           coalesce(sum(price) FILTER (WHERE unreg), 0.0) AS unregistered_revenue
    FROM marked
)
SELECT n_rows, n_unregistered, 100.0 * n_unregistered / n_rows AS pct_rows, revenue, unregistered_revenue,
       CASE WHEN revenue <> 0 THEN 100.0 * unregistered_revenue / revenue END AS pct_revenue
FROM agg
