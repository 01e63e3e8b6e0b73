SELECT p.purchase_id, p.customer_id, p.sold_at, p.price, p.source_file, p.sheet_row FROM purchases AS p
WHERE NOT EXISTS (SELECT 1 FROM buyers AS b WHERE b.customer_id IS NOT DISTINCT FROM p.customer_id)
