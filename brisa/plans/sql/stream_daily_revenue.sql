SELECT CAST(sold_at AS DATE) AS day, coalesce(sum(price), 0.0) AS revenue, count(*) AS n_rows
FROM purchases WHERE sold_at IS NOT NULL GROUP BY 1
