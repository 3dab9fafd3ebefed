SELECT
    relationship,
    sum(children)::BIGINT AS child_rows,
    sum(if(key_value IS NULL, children, 0))::BIGINT AS null_keys,
    sum(if(key_value IS NOT NULL AND parents = 0, children, 0))::BIGINT AS unmatched,
    sum(if(key_value IS NOT NULL AND parents = 1, children, 0))::BIGINT AS matched_once,
    sum(if(key_value IS NOT NULL AND parents > 1, children, 0))::BIGINT AS matched_many,
    sum(if(key_value IS NULL OR children = 0, parents, 0))::BIGINT AS unused_parents
FROM (
    SELECT * FROM relationship_keys
    UNION ALL
    SELECT *, NULL, 0, 0
    FROM unnest(['customer_demographics', 'customer_location', 'product_category', 'sales_product', 'sales_customer'])
)
GROUP BY ALL
