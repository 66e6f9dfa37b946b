WITH keys (table_name, key) AS (
    SELECT 'daily_units', [item_id, store_id, d] FROM daily_units
    UNION ALL SELECT 'daily_units_wide', [item_id, store_id] FROM daily_units_wide
    UNION ALL SELECT 'shelf_prices', [item_id, store_id, wm_yr_wk::TEXT] FROM shelf_prices
    UNION ALL SELECT 'basket_orders', [user_id, order_number]::TEXT[] FROM basket_orders
    UNION ALL SELECT 'basket_lines_prior', [order_id, product_id]::TEXT[] FROM basket_lines_prior
    UNION ALL SELECT 'basket_lines_train', [order_id, product_id]::TEXT[] FROM basket_lines_train
)
SELECT table_name, key[1] AS key_1, key[2] AS key_2, key[3] AS key_3,
       if(list_count(key) < len(key), 'null_key', 'repeated') AS reason, count(*) AS row_count
FROM keys
GROUP BY table_name, key
HAVING reason = 'null_key' OR row_count > 1
