SELECT item_id, store_id, d,
       first(units_sold ORDER BY loaded_at DESC, units_sold DESC NULLS LAST) AS units_sold,
       count(*) AS rows_seen
FROM daily_units
GROUP BY ALL
