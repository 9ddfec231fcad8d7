WITH cast_values AS (
    SELECT *,
           CASE WHEN trim(sold_at, ' ') >= '1753' AND regexp_full_match(trim(sold_at, ' '),
                    '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?)?')
                THEN try_cast(trim(sold_at, ' ')[:10] AS DATE) END AS sale_date,
           CASE WHEN abs(total) < 0.001 THEN 0 WHEN isfinite(total)
                THEN try_cast(total::VARCHAR AS DECIMAL(12,2)) END::DECIMAL(12,2) AS typed_total,
           CASE WHEN abs(freight) < 0.001 THEN 0 WHEN isfinite(freight)
                THEN try_cast(freight::VARCHAR AS DECIMAL(12,2)) END::DECIMAL(12,2) AS typed_freight
    FROM (SELECT DISTINCT * FROM sale_intake)
)
SELECT intake_id, sold_at, sale_date, typed_total AS total, typed_freight AS freight
FROM cast_values
