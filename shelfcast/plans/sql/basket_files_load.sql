WITH feeds (feed, key_name) AS (
    VALUES ('orders', 'order_id'), ('order_products_prior', NULL), ('order_products_train', NULL),
           ('products', 'product_id'), ('aisles', 'aisle_id'), ('departments', 'department_id')
), keyed AS (
    SELECT *, try_cast(cells[key_name] AS BIGINT) AS key
    FROM feeds LEFT JOIN ${parsed_csv_lines} USING (feed)
), judged AS (
    SELECT *, key_name IS NULL
              OR key IS NOT NULL AND count(*) OVER (PARTITION BY feed, good, key) = 1 AS key_ok
    FROM keyed
)
SELECT feed, count(line_no) AS data_lines, count(*) FILTER (NOT good) AS bad_lines,
       count(*) FILTER (good AND NOT key_ok) AS key_rejects,
       count(*) FILTER (good AND key_ok) AS loaded_rows,
       coalesce(sum(null_cells) FILTER (good AND key_ok), 0)::BIGINT AS null_cells
FROM judged
GROUP BY ALL
