SELECT item_id, store_id, count(*) AS total_weeks, count(*) FILTER (promo_flag = 1) AS promo_weeks,
       avg(discount_pct) AS avg_discount_pct, avg(units_sold) AS avg_units,
       avg(revenue) AS avg_revenue
FROM ${numbered_features}
GROUP BY ALL
