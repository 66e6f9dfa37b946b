WITH target AS (
    SELECT item_id, store_id, d, units_sold AS previous_units, true AS stored
    FROM daily_units
    QUALIFY 1 = row_number() OVER (
        PARTITION BY item_id, store_id, d ORDER BY loaded_at DESC, units_sold DESC NULLS LAST)
), delivery AS (
    SELECT item_id, store_id, d, max(units_sold) AS sent
    FROM ${daily_units_load}
    WHERE units_sold IS NOT NULL
    GROUP BY ALL
)
SELECT item_id, store_id, d, coalesce(sent, previous_units) AS units_sold, previous_units,
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN units_sold IS DISTINCT FROM previous_units THEN 'updated'
            ELSE 'kept' END AS merge_action
FROM target FULL JOIN delivery USING (item_id, store_id, d)
