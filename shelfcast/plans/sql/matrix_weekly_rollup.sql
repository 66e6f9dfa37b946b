-- The wide matrix rolled up by week, with each week's first event.
SELECT item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk,
       min(date) AS week_start_date,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
       any_value(COLUMNS('event_(name|type)_[12]') ORDER BY date),
       max(CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx ELSE snap_wi END)
           AS snap_flag
FROM ${daily_units_load} JOIN retail_calendar USING (d)
WHERE dept_id IS NOT NULL AND cat_id IS NOT NULL AND state_id IS NOT NULL
GROUP BY item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk
