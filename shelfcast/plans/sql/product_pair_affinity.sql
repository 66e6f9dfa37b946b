WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM ${basket_items})
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
       pair_orders * (SELECT count(DISTINCT order_id) FROM items) / (orders_a * orders_b) AS lift
FROM items AS a JOIN items AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING pair_orders >= 10
