SELECT dept_id,
       ((10000 * (base_sum - sell_price * base_count))::BIGINT // (100 * base_sum)::BIGINT)::INT
           AS cut_percent,
       count(*) AS row_count, sum(units_sold - rolling_4w_units_mean) AS extra_units,
       sum((units_sold - rolling_4w_units_mean) * sell_price) AS extra_revenue,
       sum(rolling_4w_units_mean * (rolling_4w_price_mean - sell_price)) AS revenue_given_away,
       sum(revenue - rolling_4w_units_mean * rolling_4w_price_mean) AS net_revenue
FROM ${numbered_features}
WHERE promo_flag = 1 AND sell_price > 0 AND units_sold IS NOT NULL
GROUP BY dept_id, cut_percent
