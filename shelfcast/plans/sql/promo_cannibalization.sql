WITH items AS (
    SELECT *, round(rolling_4w_units_mean * 12) AS usual,
           promo_flag = 0 AND units_sold IS NOT NULL AS bystander
    FROM ${numbered_features}
    WHERE sell_price > 0 AND usual > 0
), shelves AS (
    SELECT dept_id, coalesce(sum(usual) FILTER (deep_cut), 0) / sum(usual) AS exposure,
           count(*) FILTER (bystander) AS bystanders, sum(usual) FILTER (bystander) AS weight,
           12 * sum(units_sold) FILTER (bystander) / weight AS sales_index
    FROM items
    GROUP BY dept_id, store_id, wm_yr_wk
    HAVING bystanders > 0
), centred AS (
    SELECT *, sum(weight * exposure) OVER dept / sum(weight) OVER dept AS x,
           sum(weight * sales_index) OVER dept / sum(weight) OVER dept AS y
    FROM shelves
    WINDOW dept AS (PARTITION BY dept_id)
), fitted AS (
    SELECT dept_id, count(*) AS shelf_weeks, sum(bystanders)::BIGINT AS bystander_rows,
           max(x) AS mean_exposure, max(y) AS mean_index,
           CASE WHEN min(exposure) < max(exposure)
               THEN sum(weight * (exposure - x) * (sales_index - y))
                   / sum(weight * pow(exposure - x, 2)) END AS slope
    FROM centred
    GROUP BY dept_id
)
SELECT dept_id, shelf_weeks, bystander_rows, mean_exposure,
       mean_index - slope * mean_exposure AS quiet_index, slope
FROM fitted
