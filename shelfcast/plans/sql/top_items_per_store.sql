SELECT store_id, wm_yr_wk,
       row_number() OVER (
           PARTITION BY store_id, wm_yr_wk ORDER BY sum(revenue) DESC, item_id)::INT AS rank_no,
       item_id, sum(revenue)::DECIMAL(34, 2) AS total_revenue,
       sum(units_sold)::BIGINT AS total_units
FROM ${weekly_fact_build}
WHERE revenue IS NOT NULL
GROUP BY store_id, wm_yr_wk, item_id
QUALIFY rank_no <= 10
