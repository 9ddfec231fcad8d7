WITH spans AS (
    SELECT order_date::DATE AS order_day, ship_date::DATE AS ship_day FROM order_header
), calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS day
    FROM spans
)
SELECT day AS open_date, count(*) FILTER (order_day = day) AS placed,
       count(*) FILTER (ship_day = day) AS shipped, count(order_day) AS open_orders
FROM calendar LEFT JOIN spans ON day BETWEEN order_day AND coalesce(ship_day, DATE 'infinity')
GROUP BY day
