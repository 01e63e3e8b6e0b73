SELECT column_name, n_null FROM (
    UNPIVOT (
        SELECT count(*) FILTER (WHERE purchase_id IS NULL) AS purchase_id,
               count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
               count(*) FILTER (WHERE sold_at IS NULL) AS sold_at,
               count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at,
               count(*) FILTER (WHERE channel IS NULL) AS channel,
               count(*) FILTER (WHERE brand IS NULL) AS brand,
               count(*) FILTER (WHERE department IS NULL) AS department,
               count(*) FILTER (WHERE state IS NULL) AS state,
               count(*) FILTER (WHERE price IS NULL) AS price,
               count(*) FILTER (WHERE price_with_freight IS NULL) AS price_with_freight,
               count(*) FILTER (WHERE source_file IS NULL) AS source_file,
               count(*) FILTER (WHERE sheet_row IS NULL) AS sheet_row
        FROM purchases
    ) ON COLUMNS(*) INTO NAME column_name VALUE n_null
)
