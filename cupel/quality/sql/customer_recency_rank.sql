SELECT * EXCLUDE (place), place AS flag_last, place = 1 AND cst_id IS NOT NULL AS kept FROM customer_precedence
