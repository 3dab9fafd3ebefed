SELECT * EXCLUDE (place) FROM customer_precedence WHERE place = 1
