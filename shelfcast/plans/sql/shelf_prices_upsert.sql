WITH target AS (
    SELECT store_id, item_id, wm_yr_wk, sell_price AS previous_price, true AS stored
    FROM ${current_prices}
), delivery AS (
    SELECT store_id, item_id, wm_yr_wk, sell_price AS sent_price, true AS sent
    FROM ${prices_csv_load}
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND wm_yr_wk IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY store_id, item_id, wm_yr_wk ORDER BY file_name DESC, line_no DESC)
)
SELECT store_id, item_id, wm_yr_wk, if(sent, sent_price, previous_price) AS sell_price,
       previous_price,
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN sell_price IS DISTINCT FROM previous_price THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM target FULL JOIN delivery USING (store_id, item_id, wm_yr_wk)
