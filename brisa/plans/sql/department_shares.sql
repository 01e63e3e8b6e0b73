SELECT department, count(*) AS n_rows, count(*) * 1.0 / sum(count(*)) OVER () AS share
FROM purchases WHERE department IS NOT NULL GROUP BY department
