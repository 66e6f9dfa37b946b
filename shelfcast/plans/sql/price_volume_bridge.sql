WITH yearly AS (
    SELECT store_id, item_id, floor(wm_yr_wk / 100)::INT AS retail_year,
           sum(units_sold)::BIGINT AS u1, sum(revenue) AS r1
    FROM ${weekly_fact_build}
    WHERE revenue IS NOT NULL
    GROUP BY ALL
), year_before AS (
    SELECT store_id, item_id, retail_year + 1 AS retail_year, u1 AS u0, r1 AS r0 FROM yearly
), items AS (
    SELECT *, coalesce(u0 > 0 AND u1 > 0, false) AS comparable
    FROM yearly FULL JOIN year_before USING (store_id, item_id, retail_year)
)
SELECT store_id, retail_year,
       sum(r1)::DECIMAL(34, 2) AS revenue, sum(r0)::DECIMAL(34, 2) AS prior_revenue,
       sum(if(comparable, ((u1 - u0) * r0)::DOUBLE / u0, 0)) AS volume_effect,
       sum(if(comparable, (r1 * u0 - r0 * u1)::DOUBLE / u0, 0)) AS price_effect,
       sum(if(comparable, 0, coalesce(r1, 0) - coalesce(r0, 0)))::DECIMAL(34, 2)
           AS assortment_effect
FROM items
GROUP BY ALL
HAVING count(r1) > 0 AND count(r0) > 0
