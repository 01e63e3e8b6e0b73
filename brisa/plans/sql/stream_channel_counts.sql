SELECT CASE WHEN channel = 'Mobil' THEN 'Mobile' ELSE channel END AS channel, count(*) AS n_rows
FROM purchases WHERE channel IS NOT NULL GROUP BY 1
