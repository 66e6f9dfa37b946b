-- The rows of one episode have seen the same number of unpromoted rows.
WITH marked AS (
    SELECT *, sum(1 - promo_flag) OVER (PARTITION BY item_id, store_id ORDER BY row_no) AS breaks
    FROM ${numbered_features}
)
SELECT item_id, store_id,
       row_number() OVER (PARTITION BY item_id, store_id ORDER BY breaks)::INT AS episode_no,
       min(week_start_date) AS first_date, max(week_start_date) AS last_date,
       count(*) AS promo_weeks, max(discount_pct) AS max_discount_pct,
       sum(units_sold)::BIGINT AS total_units, sum(revenue)::DECIMAL(34, 2) AS total_revenue,
       first(rolling_4w_units_mean ORDER BY row_no) AS units_before
FROM marked
WHERE promo_flag = 1
GROUP BY item_id, store_id, breaks
