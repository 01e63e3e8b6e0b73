SELECT customer_id, segment, balance, state, signup_at, updated_at, source_file, sheet_row FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, source_file DESC, sheet_row DESC) AS rn
    FROM buyers WHERE customer_id IS NOT NULL
) WHERE rn = 1
