SELECT sum(revenue)::DECIMAL(34, 2) AS total_revenue, sum(units_sold)::BIGINT AS total_units,
       avg(revenue) AS avg_weekly_revenue, avg(units_sold) AS avg_weekly_units,
       count(DISTINCT item_id) AS unique_items, count(DISTINCT store_id) AS unique_stores
FROM ${weekly_fact_build}
