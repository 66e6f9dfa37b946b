SELECT item_id, store_id, state_id, d, units_sold, date, wm_yr_wk, month, year,
       event_name_1, event_type_1, event_name_2, event_type_2,
       CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx ELSE snap_wi END AS snap_flag
FROM daily_units LEFT JOIN retail_calendar USING (d)
