WITH p AS (
  SELECT upper(regexp_replace(split_part(state, ',', 1), '^\s+|\s+$', '', 'g')) AS state, sold_at::DATE AS day, price
  FROM (SELECT DISTINCT ON (source_file, sheet_row) * FROM purchases WHERE sold_at IS NOT NULL)
), d AS (SELECT state, day, sum(price) AS revenue FROM p WHERE state <> '' GROUP BY ALL),
grid AS (
  SELECT state, unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT DISTINCT state FROM d)
), x AS (
  SELECT state, day, round(coalesce(revenue, 0), 2) AS revenue, ln(1 + greatest(round(coalesce(revenue, 0), 2), 0)) AS x
  FROM grid LEFT JOIN d USING (state, day)
), w AS (
  SELECT *, list(x) OVER (PARTITION BY state ORDER BY day ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING) AS past FROM x
), u AS (SELECT *, list_median(past) AS usual FROM w WHERE len(past) = 56),
s AS (SELECT *, list_median([abs(p - usual) FOR p IN past]) AS spread FROM u)
SELECT state, day, revenue, exp(usual) - 1 AS expected, CASE WHEN spread > 0 THEN 0.6745 * (x - usual) / spread END AS score,
       coalesce(abs(CASE WHEN spread > 0 THEN 0.6745 * (x - usual) / spread END) > 3.5, FALSE) AS is_anomaly
FROM s
