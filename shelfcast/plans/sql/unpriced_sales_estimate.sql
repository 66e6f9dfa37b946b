WITH quotes AS (
    SELECT item_id, store_id, wm_yr_wk AS price_week, sell_price AS last_price
    FROM shelf_prices
    WHERE sell_price > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY item_id, store_id, wm_yr_wk ORDER BY loaded_at DESC, sell_price DESC)
)
SELECT f.item_id, f.store_id, wm_yr_wk, units_sold, price_week, last_price,
       (units_sold * last_price::DECIMAL(19, 2))::DECIMAL(24, 2) AS estimated_revenue
FROM ${weekly_fact_build} AS f
ASOF LEFT JOIN quotes AS q
    ON f.item_id = q.item_id AND f.store_id = q.store_id AND wm_yr_wk > price_week
WHERE sell_price IS NULL AND units_sold > 0
