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
), checked AS (
    SELECT *,
           CASE WHEN sold_at IS NOT NULL AND sale_date IS NULL THEN 'sold_at'
                WHEN total IS NOT NULL AND typed_total IS NULL THEN 'total'
                WHEN freight IS NOT NULL AND typed_freight IS NULL THEN 'freight' END AS problem
    FROM cast_values
)
SELECT received_at::DATE AS received_date, count(*) FILTER (problem IS NULL) AS loaded,
       count(problem) AS quarantined,
       (sum(typed_total) FILTER (problem IS NULL))::DECIMAL(22,2) AS total,
       (sum(typed_freight) FILTER (problem IS NULL))::DECIMAL(22,2) AS freight
FROM checked
GROUP BY received_date
