SELECT file_name, line_no, cells['store_id'] AS store_id, cells['item_id'] AS item_id,
       try_cast(cells['wm_yr_wk'] AS INT) AS wm_yr_wk,
       try_cast(cells['sell_price'] AS DECIMAL(12, 2)) AS sell_price
FROM ${parsed_csv_lines}
WHERE feed = 'sell_prices' AND good
