WITH totals AS ${daily_totals},
named AS (
    SELECT DISTINCT date, unnest([event_name_1, event_name_2]) AS event_name FROM retail_calendar
)
SELECT event_name, e.store_id, count(*) AS pair_count, sum(e.units)::BIGINT AS event_units,
       sum(r.units)::BIGINT AS reference_units, event_units / nullif(reference_units, 0) AS lift
FROM named
JOIN totals AS e USING (date)
JOIN totals AS r ON r.item_id = e.item_id AND r.store_id = e.store_id AND r.date = e.date - 7
WHERE event_name IS NOT NULL
GROUP BY event_name, e.store_id
