SELECT purchase_id, count(*) AS n_rows FROM purchases WHERE purchase_id IS NOT NULL
GROUP BY purchase_id HAVING count(*) > 1
