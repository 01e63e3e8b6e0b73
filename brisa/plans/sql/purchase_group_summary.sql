WITH k AS (
    SELECT CASE WHEN strpos(state, ',') = 0 THEN state ELSE substr(state, 1, strpos(state, ',') - 1) END AS state_code,
           CASE WHEN channel = 'Mobil' THEN 'Mobile' ELSE channel END AS channel_fixed,
           price
    FROM purchases
)
SELECT state_code, channel_fixed, count(*) AS n_rows, count(price) AS n_priced,
       coalesce(sum(price), 0.0) AS revenue, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM k WHERE state_code IS NOT NULL AND channel_fixed IS NOT NULL
GROUP BY state_code, channel_fixed
