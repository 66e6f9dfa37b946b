SELECT *,
       lag(units_sold::DOUBLE, 1) OVER ordered AS lag_1_units,
       lag(units_sold::DOUBLE, 2) OVER ordered AS lag_2_units,
       lag(units_sold::DOUBLE, 4) OVER ordered AS lag_4_units,
       avg(units_sold) OVER recent AS rolling_4w_mean,
       coalesce(stddev_samp(units_sold) OVER recent, 0) AS rolling_4w_std
FROM ${product_week_base}
WINDOW ordered AS (PARTITION BY product_id ORDER BY week_id NULLS LAST),
       recent AS (PARTITION BY product_id ORDER BY week_id NULLS LAST
                  ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
QUALIFY row_number() OVER ordered > 1
