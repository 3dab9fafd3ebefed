WITH aged AS (
    SELECT
        *,
        year(order_date) - year(birthdate)
            - (strftime(order_date, '%m-%d') < strftime(birthdate, '%m-%d'))::INTEGER AS age
    FROM gold_sales_wide WHERE customer_key IS NOT NULL
)
SELECT
    if(age >= 0, age // 10 * 10, NULL)::INTEGER AS age_decade, gender, marital_status, product_line,
    count(*) AS line_count, count(DISTINCT customer_key) AS customers,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM aged
GROUP BY ALL
