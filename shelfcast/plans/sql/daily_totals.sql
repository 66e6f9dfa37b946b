-- The units of each series on each date that has any non-null row.
SELECT item_id, store_id, date, sum(units_sold)::BIGINT AS units
FROM daily_units JOIN retail_calendar USING (d)
WHERE units_sold IS NOT NULL
GROUP BY ALL
