SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, units_sold
FROM daily_units_wide UNPIVOT INCLUDE NULLS (units_sold FOR d IN (COLUMNS('^d_')))
