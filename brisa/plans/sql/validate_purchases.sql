SELECT purchase_id, source_file, sheet_row, 'missing_sold_at' AS check_name FROM purchases WHERE sold_at IS NULL
UNION ALL
SELECT purchase_id, source_file, sheet_row, 'missing_price' FROM purchases WHERE price IS NULL
UNION ALL
SELECT purchase_id, source_file, sheet_row, 'negative_price' FROM purchases WHERE price < 0
UNION ALL
SELECT purchase_id, source_file, sheet_row, 'freight_below_price' FROM purchases
WHERE price IS NOT NULL AND price_with_freight IS NOT NULL AND price_with_freight < price
