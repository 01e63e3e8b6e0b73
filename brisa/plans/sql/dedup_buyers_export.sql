SELECT customer_id, segment, balance, state, signup_at, updated_at, source_file, sheet_row FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_file, sheet_row) AS rn FROM buyers
) WHERE rn = 1
