-- The rows of an enclosing `weeks` query with their prices and revenue.
SELECT item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk, week_start_date, units_sold,
       sell_price, (units_sold * sell_price::DECIMAL(19, 2))::DECIMAL(24, 2) AS revenue,
       event_name_1, event_type_1, event_name_2, event_type_2, snap_flag
FROM weeks LEFT JOIN shelf_prices USING (store_id, item_id, wm_yr_wk)
