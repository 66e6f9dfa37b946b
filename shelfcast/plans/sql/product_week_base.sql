SELECT week_id, product_id, department_id, aisle_id,
       count(*) AS units_sold, sum(reordered)::BIGINT AS reorder_units,
       count(DISTINCT order_id) AS order_count, avg(add_to_cart_order) AS avg_add_to_cart_order,
       avg(days_since_prior_order) AS avg_days_since_prior_order
FROM ${order_lines_stage} JOIN basket_products USING (product_id)
GROUP BY ALL
