SELECT item_id, store_id, max(wm_yr_wk) AS latest_week,
       first(sell_price ORDER BY wm_yr_wk DESC, loaded_at DESC, sell_price DESC NULLS LAST)
           AS latest_price,
       min(sell_price) AS min_price, max(sell_price) AS max_price, count(*) AS rows_seen
FROM shelf_prices
GROUP BY ALL
