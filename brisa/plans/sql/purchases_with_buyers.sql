WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, sheet_row) AS rn FROM buyers
    ) WHERE rn = 1
)
SELECT p.purchase_id, p.customer_id, p.sold_at, p.channel, p.department, p.price, p.source_file, p.sheet_row,
       f.segment, f.balance, f.state AS customer_state
FROM purchases AS p LEFT JOIN firsts AS f ON p.customer_id IS NOT DISTINCT FROM f.customer_id
