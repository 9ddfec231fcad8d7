SELECT band_high, count(detail_id) AS line_count, count(DISTINCT sales_order_id) AS order_count,
       min(line_total) AS min_total, max(line_total) AS max_total,
       sum(line_total)::DECIMAL(29,4) AS sum_total
FROM (VALUES (110), (12500), (12600), (52500)) bands(band_high)
LEFT JOIN order_detail ON unit_price BETWEEN 100 AND band_high
GROUP BY band_high
