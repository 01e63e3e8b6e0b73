-- Brazilian national holidays for every year of a CTE named s (column day):
-- fixed dates, Good Friday from the Gregorian Easter rule, 20 Nov from 2024.
years AS (
    SELECT DISTINCT year(day) AS y FROM s
), easter AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years
), easter2 AS (
    SELECT y, a, b, c, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f, c // 4 AS i, c % 4 AS k FROM easter
), easter3 AS (
    SELECT *, (19 * a + b - d - ((b - f + 1) // 3) + 15) % 30 AS h FROM easter2
), easter4 AS (
    SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM easter3
), easter5 AS (
    SELECT y, h, l, (a + 11 * h + 22 * l) // 451 AS m FROM easter4
), good_friday AS (
    SELECT make_date(y, CAST((h + l - 7 * m + 114) // 31 AS INT), CAST((h + l - 7 * m + 114) % 31 + 1 AS INT)) - INTERVAL 2 DAY AS holiday
    FROM easter5
), holidays AS (
    SELECT CAST(holiday AS DATE) AS holiday FROM good_friday
    UNION
    SELECT make_date(y, md[1], md[2]) FROM years,
        unnest([[1, 1], [4, 21], [5, 1], [9, 7], [10, 12], [11, 2], [11, 15], [12, 25]]) AS t(md)
    UNION
    SELECT make_date(y, 11, 20) FROM years WHERE y >= 2024
)
