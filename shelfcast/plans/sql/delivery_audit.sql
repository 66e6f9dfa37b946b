WITH keys (feed, key_name) AS (
    VALUES ('orders', 'order_id'), ('products', 'product_id'), ('aisles', 'aisle_id'),
           ('departments', 'department_id')
), keyed AS (
    SELECT *, try_cast(cells[key_name] AS BIGINT) AS key
    FROM ${parsed_csv_lines} LEFT JOIN keys USING (feed)
), judged AS (
    SELECT *, CASE WHEN NOT good THEN reason
                   WHEN key_name IS NULL THEN 'accepted'
                   WHEN key IS NULL THEN 'null_key'
                   WHEN count(*) OVER (PARTITION BY feed, good, key) > 1 THEN 'repeated_key'
                   ELSE 'accepted' END AS outcome
    FROM keyed
)
SELECT feed, file_name, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM judged
GROUP BY ALL
