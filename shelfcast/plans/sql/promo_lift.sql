SELECT dept_id,
       CASE WHEN deep_cut THEN 'deep' WHEN promo_flag = 1 THEN 'shallow' ELSE 'none' END AS depth,
       count(*) AS row_count, sum(units_sold)::BIGINT AS actual_units,
       sum(rolling_4w_units_mean) AS baseline_units, avg(discount_pct) AS avg_discount_pct,
       actual_units / nullif(baseline_units, 0) AS lift
FROM ${numbered_features}
WHERE units_sold IS NOT NULL AND sell_price > 0 AND base_sum > 0
GROUP BY dept_id, depth
