WITH s AS (
    -- include: daily_series
), b AS (
    SELECT CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
           CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi
    FROM s
), binned AS (
    SELECT least(greatest(CAST(floor((price - lo) / ((hi - lo) / 10)) AS INT) + 1, 1), 10) AS bin FROM s, b
)
SELECT k AS bin, lo + (k - 1) * (hi - lo) / 10 AS bin_lo, lo + k * (hi - lo) / 10 AS bin_hi,
       (SELECT count(*) FROM binned WHERE binned.bin = k) AS n_days
FROM b, range(1, 11) AS t(k)
