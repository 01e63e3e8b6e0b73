SELECT channel, count(*) AS n_rows FROM purchases WHERE channel IS NOT NULL
GROUP BY channel ORDER BY n_rows DESC, channel
