WITH delivered AS (
    SELECT try_cast(cells['order_id'] AS BIGINT) AS order_id, cells
    FROM ${parsed_csv_lines}
    WHERE feed = 'orders' AND good
    QUALIFY order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) = 1
)
SELECT *, false AS appended FROM basket_orders
UNION ALL
SELECT order_id, cells['user_id']::BIGINT, cells['eval_set'], cells['order_number']::INT,
       cells['order_dow']::INT, cells['order_hour_of_day']::INT,
       cells['days_since_prior_order']::DOUBLE, true
FROM delivered ANTI JOIN basket_orders USING (order_id)
