WITH source_rows (table_name, good, null_cells) AS (
    SELECT if(feed = 'calendar', 'calendar', 'prices'), good, null_cells
    FROM ${parsed_csv_lines}
    WHERE feed IN ('calendar', 'sell_prices')
    UNION ALL
    SELECT 'series_meta', true, 6 - list_count([id, item_id, dept_id, cat_id, store_id, state_id])
    FROM daily_units_wide
)
SELECT table_name, count(good) AS source_rows, count(*) FILTER (NOT good) AS bad_rows,
       count(*) FILTER (good) AS loaded_rows,
       coalesce(sum(null_cells) FILTER (good), 0)::BIGINT AS null_cells
FROM (VALUES ('calendar'), ('prices'), ('series_meta')) AS names (table_name)
LEFT JOIN source_rows USING (table_name)
GROUP BY ALL
