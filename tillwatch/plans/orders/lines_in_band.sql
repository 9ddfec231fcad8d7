SELECT * FROM order_detail WHERE unit_price BETWEEN 100 AND 110
