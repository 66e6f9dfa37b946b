WITH complete AS (
    SELECT wm_yr_wk, units_sold, COLUMNS('^lag_._units$|^rolling_4w_units_mean$')::DOUBLE
    FROM ${numbered_features}
    WHERE units_sold + lag_1_units + lag_2_units + lag_4_units + rolling_4w_units_mean IS NOT NULL
)
SELECT wm_yr_wk, predictor, count(*) AS row_count, avg(abs(forecast - units_sold)) AS mae,
       sqrt(avg(pow(forecast - units_sold, 2))) AS rmse,
       sum(abs(forecast - units_sold)) / nullif(sum(abs(units_sold)), 0) AS wape
FROM complete
UNPIVOT (forecast FOR predictor IN (lag_1_units, lag_2_units, lag_4_units, rolling_4w_units_mean))
GROUP BY ALL
