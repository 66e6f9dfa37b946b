WITH history AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_orders,
           max(order_number) OVER (PARTITION BY user_id) AS latest
    FROM basket_orders
    WHERE eval_set = 'prior' AND user_id IS NOT NULL
)
SELECT user_id, product_id, count(DISTINCT order_id) AS product_orders, user_orders,
       product_orders / user_orders AS order_share,
       min(order_number) AS first_order_number, max(order_number) AS last_order_number,
       latest - last_order_number AS orders_since, avg(add_to_cart_order) AS avg_add_to_cart_order
FROM history JOIN basket_lines_prior USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY user_id, product_id, user_orders, latest
