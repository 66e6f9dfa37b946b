SELECT store_id, wm_yr_wk, sum(units_sold)::BIGINT AS total_units,
       sum(if(sell_price IS NULL, units_sold, 0))::BIGINT AS unpriced_units,
       coalesce(sum(units_sold * sell_price::DECIMAL(19, 2)), 0)::DECIMAL(34, 2) AS total_revenue
FROM daily_units
JOIN retail_calendar USING (d)
LEFT JOIN ${current_prices} USING (store_id, item_id, wm_yr_wk)
WHERE units_sold IS NOT NULL
GROUP BY ALL
