WITH all_lines AS (
    SELECT 'prior' AS line_set, * FROM basket_lines_prior
    UNION ALL SELECT 'train', * FROM basket_lines_train
)
SELECT line_set,
       CASE WHEN l.order_id IS NULL THEN 'no_id' WHEN o.order_id IS NULL THEN 'unknown'
            WHEN eval_set IS DISTINCT FROM line_set THEN 'other_set' ELSE 'ok' END AS order_status,
       CASE WHEN l.product_id IS NULL THEN 'no_id' WHEN p.product_id IS NULL THEN 'unknown'
            WHEN a.aisle_id IS NULL THEN 'no_aisle'
            WHEN d.department_id IS NULL THEN 'no_department'
            ELSE 'ok' END AS product_status,
       count(*) AS line_count, count(DISTINCT l.order_id) AS order_count
FROM all_lines AS l
LEFT JOIN basket_orders AS o ON l.order_id = o.order_id
LEFT JOIN basket_products AS p ON l.product_id = p.product_id
LEFT JOIN basket_aisles AS a ON p.aisle_id = a.aisle_id
LEFT JOIN basket_departments AS d ON p.department_id = d.department_id
GROUP BY ALL
