WITH state AS ${latest_series_state},
priced AS (
    SELECT item_id, store_id, sell_price AS current_price,
           (sell_price * 0.85)::DECIMAL(16, 4) AS allowed_min_price,
           (sell_price * 1.15)::DECIMAL(16, 4) AS allowed_max_price,
           historical_min_price, historical_max_price
    FROM state
    WHERE sell_price > 0
)
SELECT request_id, item_id, store_id, new_price,
       CASE WHEN known IS NULL THEN 'unknown_series'
            WHEN current_price IS NULL THEN 'invalid_price'
            WHEN new_price BETWEEN allowed_min_price AND allowed_max_price THEN 'ok'
            ELSE 'out_of_range' END AS status,
       priced.* EXCLUDE (item_id, store_id),
       CASE WHEN status = 'ok'
            THEN new_price NOT BETWEEN historical_min_price AND historical_max_price
       END AS outside_history
FROM service_requests
LEFT JOIN (SELECT item_id, store_id, true AS known FROM state) USING (item_id, store_id)
LEFT JOIN priced USING (item_id, store_id)
WHERE route = 'scenario'
