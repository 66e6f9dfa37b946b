SELECT department_id, aisle_id, department, aisle, count(*) AS units_sold,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS user_count,
       avg(reordered) AS reorder_rate
FROM basket_lines_prior
JOIN basket_orders USING (order_id)
JOIN basket_products USING (product_id)
LEFT JOIN basket_aisles USING (aisle_id)
LEFT JOIN basket_departments USING (department_id)
WHERE eval_set = 'prior'
GROUP BY ALL
