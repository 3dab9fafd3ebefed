-- Two names are one edit apart if they agree before some position and after the character that is changed there.
WITH people AS (
    SELECT DISTINCT customer_id, birthdate, lower(first_name || ' ' || last_name) AS name
    FROM gold_dim_customers
    WHERE first_name <> '' AND last_name <> '' AND birthdate >= DATE '1924-01-01'
)
SELECT DISTINCT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, (a.name <> b.name)::INTEGER AS edits
FROM people AS a JOIN people AS b ON a.birthdate = b.birthdate AND a.customer_id < b.customer_id
WHERE list_bool_or([
    left(a.name, i - 1) = left(b.name, i - 1)
        AND (substr(a.name, i + 1) IN (substr(b.name, i), substr(b.name, i + 1))
            OR substr(a.name, i) = substr(b.name, i + 1))
    FOR i IN range(1, length(a.name) + 2)
])
