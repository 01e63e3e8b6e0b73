SELECT *, (epoch_us(loaded_at) - epoch_us(sold_at)) / 3600000000.0 AS lateness_hours
FROM purchases
WHERE sold_at IS NOT NULL AND loaded_at > CAST(CAST(sold_at AS DATE) + INTERVAL 3 DAY AS TIMESTAMP)
