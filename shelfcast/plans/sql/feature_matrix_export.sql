SELECT item_id, store_id, row_no, wm_yr_wk, split, units_sold,
       coalesce(COLUMNS('^(lag_.|rolling_4w)_units'), 0)::DOUBLE,
       coalesce(COLUMNS('^(sell_price|lag_1_price|rolling_4w_price_mean)$'), 0)::DOUBLE,
       coalesce(COLUMNS('^(price_.*|promo_flag|discount_pct)$'), 0)::DOUBLE,
       coalesce(snap_flag, 0)::DOUBLE AS snap_flag
FROM ${split_features}
