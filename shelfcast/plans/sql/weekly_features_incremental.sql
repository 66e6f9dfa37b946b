WITH sales AS (SELECT * FROM daily_units JOIN retail_calendar USING (d)),
changed AS (
    SELECT item_id, store_id, max(loaded_at) >= TIMESTAMPTZ '2024-01-29 00:00:00+00' AS refreshed
    FROM (
        SELECT item_id, store_id, loaded_at FROM sales
        UNION ALL
        SELECT item_id, store_id, loaded_at
        FROM shelf_prices SEMI JOIN sales USING (item_id, store_id, wm_yr_wk)
    )
    GROUP BY ALL
)
SELECT * FROM ${weekly_features_build} JOIN changed USING (item_id, store_id)
