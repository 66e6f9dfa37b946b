WITH places AS (
    SELECT *, unnest(['all', 'state', 'store']) AS place_level,
           unnest([NULL, state_id, store_id]) AS place
    FROM ${weekly_fact_build}
), cells AS (
    SELECT *, unnest(['all', 'category', 'department']) AS product_level,
           unnest([NULL, cat_id, dept_id]) AS product_group
    FROM places
)
SELECT wm_yr_wk, place_level, place, product_level, product_group,
       sum(units_sold)::BIGINT AS total_units, sum(revenue)::DECIMAL(34, 2) AS total_revenue,
       count(DISTINCT item_id) AS unique_items
FROM cells
GROUP BY ALL
