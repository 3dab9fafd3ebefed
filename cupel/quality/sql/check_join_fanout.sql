SELECT relationship, key_value, parents AS parent_rows, children AS child_rows, children * (parents - 1) AS extra_rows
FROM relationship_keys
WHERE key_value IS NOT NULL AND parents > 1
