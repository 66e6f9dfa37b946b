WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM ${product_pair_affinity}
    WHERE pair_orders >= 20
      AND pair_orders * (SELECT count(DISTINCT order_id) FROM ${basket_items})
          >= 2 * orders_a * orders_b
), reached AS (
    SELECT product_id, product_id AS origin
    FROM links
    GROUP BY product_id
    HAVING product_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (product_id)
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, link_count
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS link_count FROM links GROUP BY ALL) USING (product_id)
