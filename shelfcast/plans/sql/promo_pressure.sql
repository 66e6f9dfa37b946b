SELECT item_id, store_id, count(*) AS total_weeks, count(*) FILTER (deep_cut) AS promo_weeks,
       avg(signed_discount) AS avg_discount_pct, avg(units_sold) AS avg_units,
       avg(revenue) AS avg_revenue
FROM ${numbered_features}
GROUP BY ALL
