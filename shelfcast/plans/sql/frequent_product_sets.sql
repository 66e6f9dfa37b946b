-- Each frequent set is extended by the greater products of the baskets that hold it.
WITH RECURSIVE items AS ${basket_items},
total AS (SELECT count(DISTINCT order_id) AS baskets FROM items),
frequent AS (
    SELECT [product_id] AS products, list(order_id) AS holders
    FROM items
    GROUP BY product_id
    HAVING count(*) >= 10 AND count(*) * 200 >= (SELECT baskets FROM total)
    UNION ALL
    SELECT list_append(products, product_id), list(order_id)
    FROM (SELECT products, unnest(holders) AS order_id FROM frequent) JOIN items USING (order_id)
    WHERE product_id > products[-1]
    GROUP BY products, product_id
    HAVING count(*) >= 10 AND count(*) * 200 >= (SELECT baskets FROM total)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       len(holders) AS order_count, len(holders) / (SELECT baskets FROM total) AS support
FROM frequent
