SELECT order_id, ((order_number::BIGINT - 1) // 4)::INT AS week_id, days_since_prior_order,
       product_id, add_to_cart_order, reordered
FROM basket_orders JOIN basket_lines_prior USING (order_id)
WHERE eval_set = 'prior'
