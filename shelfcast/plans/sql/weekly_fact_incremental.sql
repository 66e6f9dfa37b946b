WITH arrivals AS (
    SELECT item_id, store_id, wm_yr_wk, [dept_id, cat_id, state_id] AS path,
           bool_or(loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00') AS had_sales,
           bool_or(loaded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00') AS new_sales
    FROM daily_units JOIN retail_calendar USING (d)
    GROUP BY ALL
), repriced AS (
    SELECT DISTINCT item_id, store_id, wm_yr_wk, true AS new_price
    FROM shelf_prices
    WHERE loaded_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT fact.*,
       CASE WHEN NOT had_sales THEN 'inserted' WHEN new_sales OR new_price THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM ${weekly_fact_build} AS fact
JOIN arrivals USING (item_id, store_id, wm_yr_wk)
LEFT JOIN repriced USING (item_id, store_id, wm_yr_wk)
WHERE path IS NOT DISTINCT FROM [dept_id, cat_id, state_id]
