-- Daily sales rolled up by hierarchy path and retail week, before prices.
SELECT item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk,
       min(date) AS week_start_date,
       sum(units_sold)::BIGINT AS units_sold,
       max(COLUMNS('event_(name|type)_[12]')),
       max(CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx ELSE snap_wi END)
           AS snap_flag
FROM daily_units JOIN retail_calendar USING (d)
GROUP BY item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk
