SELECT DISTINCT order_id, product_id
FROM basket_lines_prior
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
