SELECT * EXCLUDE (ship_date) FROM order_header WHERE ship_date IS NULL
