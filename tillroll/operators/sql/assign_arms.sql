WITH u AS (SELECT DISTINCT unit_id FROM ab_units WHERE unit_id IS NOT NULL),
b AS (
    SELECT unit_id, CAST(('0x' || substr(md5('fbt-next' || CAST(unit_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS bucket
    FROM u
)
SELECT unit_id, bucket, CASE WHEN bucket < 0.5 THEN 'treatment' ELSE 'control' END AS arm FROM b
