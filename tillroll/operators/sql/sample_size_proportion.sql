WITH units AS (SELECT DISTINCT * FROM ab_units),
b AS (
    SELECT experiment,
           count(*) FILTER (WHERE arm = 'control' AND attached IS NOT NULL) AS units,
           avg(CAST(attached AS DOUBLE)) FILTER (WHERE arm = 'control' AND attached IS NOT NULL) AS p0
    FROM units GROUP BY experiment
),
s AS (SELECT *, p0 * 1.2 AS p1r FROM b)
SELECT experiment, CAST(units AS BIGINT) AS units, p0,
       CASE WHEN p0 > 0 AND p1r <= 1 THEN p1r END AS p1,
       CASE WHEN p0 > 0 AND p1r <= 1 THEN CAST(ceil(2 * pow((1.6448536269514722 + 0.8416212335729143)
            / (2 * asin(sqrt(p1r)) - 2 * asin(sqrt(p0))), 2)) AS BIGINT) END AS n_per_arm
FROM s
