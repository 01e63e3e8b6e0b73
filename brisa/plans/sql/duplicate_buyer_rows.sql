SELECT customer_id, segment, balance, state, signup_at, updated_at, count(*) AS n_duplicates
FROM buyers
GROUP BY customer_id, segment, balance, state, signup_at, updated_at
HAVING count(*) > 1
ORDER BY n_duplicates DESC, customer_id NULLS FIRST, segment NULLS FIRST, balance NULLS FIRST,
         state NULLS FIRST, signup_at NULLS FIRST, updated_at NULLS FIRST
LIMIT 5
