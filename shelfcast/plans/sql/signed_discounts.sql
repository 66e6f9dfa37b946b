SELECT item_id, store_id, row_no, week_start_date, sell_price, units_sold, revenue,
       rolling_4w_price_mean, signed_discount AS discount_pct_to_recent_base
FROM ${numbered_features}
