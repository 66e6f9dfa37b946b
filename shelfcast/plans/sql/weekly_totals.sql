SELECT wm_yr_wk, sum(revenue)::DECIMAL(34, 2) AS weekly_revenue,
       sum(units_sold)::BIGINT AS weekly_units
FROM ${weekly_fact_build}
GROUP BY ALL
