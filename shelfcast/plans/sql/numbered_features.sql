-- The weekly features with their row number, and the base price as an exact sum and count.
WITH placed AS (
    SELECT *, row_number() OVER (
                  PARTITION BY item_id, store_id
                  ORDER BY week_start_date, sell_price NULLS LAST, dept_id NULLS LAST,
                           cat_id NULLS LAST, state_id NULLS LAST) AS place
    FROM ${weekly_fact_build}
), history AS (
    SELECT *,
           lag(units_sold, 1) OVER ordered AS lag_1_units,
           lag(units_sold, 2) OVER ordered AS lag_2_units,
           lag(units_sold, 4) OVER ordered AS lag_4_units,
           avg(units_sold) OVER recent AS rolling_4w_units_mean,
           stddev_pop(units_sold) OVER recent AS rolling_4w_units_std,
           lag(sell_price) OVER ordered AS lag_1_price,
           avg(sell_price) OVER recent AS rolling_4w_price_mean,
           min(sell_price) OVER series AS historical_min_price,
           max(sell_price) OVER series AS historical_max_price,
           sum(sell_price) OVER recent AS base_sum,
           count(sell_price) OVER recent AS base_count
    FROM placed
    WINDOW series AS (PARTITION BY item_id, store_id),
           ordered AS (PARTITION BY item_id, store_id ORDER BY place),
           recent AS (PARTITION BY item_id, store_id ORDER BY place
                      ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
), compared AS (
    SELECT *,
           (sell_price * base_count - base_sum)::DOUBLE / nullif(base_sum, 0) AS signed_discount,
           coalesce(base_sum <> 0 AND sell_price * base_count < base_sum, false) AS promoted,
           base_sum <> 0
               AND sign(base_sum) * (100 * sell_price * base_count - 95 * base_sum) <= 0 AS deep_cut
    FROM history
    WHERE lag_1_units IS NOT NULL
)
SELECT * EXCLUDE (place, promoted),
       if(lag_1_price <> 0, (sell_price - lag_1_price)::DOUBLE / nullif(lag_1_price, 0), 0)
           AS price_change_pct_1w,
       if(base_sum <> 0, signed_discount, 0) AS price_vs_rolling_4w_pct,
       promoted::INT AS promo_flag,
       if(promoted, -signed_discount, 0) AS discount_pct,
       row_number() OVER (PARTITION BY item_id, store_id ORDER BY place)::INT AS row_no
FROM compared
