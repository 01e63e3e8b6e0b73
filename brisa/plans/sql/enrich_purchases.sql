WITH shares AS (
    SELECT department, count(*) * 1.0 / sum(count(*)) OVER () AS share
    FROM purchases WHERE department IS NOT NULL GROUP BY department
), common AS (
    SELECT department FROM shares WHERE share > 0.04
)
SELECT p.*,
       CASE WHEN p.state IS NULL THEN NULL
            WHEN strpos(p.state, ',') = 0 THEN p.state
            ELSE substr(p.state, 1, strpos(p.state, ',') - 1) END AS state_code,
       p.price_with_freight - p.price AS freight,
       CASE WHEN p.channel = 'Mobil' THEN 'Mobile' ELSE p.channel END AS channel_fixed,
       coalesce(c.department, 'Outros') AS department_group
FROM purchases AS p LEFT JOIN common AS c ON p.department = c.department
