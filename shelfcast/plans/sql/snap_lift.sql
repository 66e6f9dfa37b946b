WITH flagged AS (
    SELECT *, CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx ELSE snap_wi END AS flag
    FROM daily_units JOIN retail_calendar USING (d)
)
SELECT state_id, cat_id,
       count(*) FILTER (flag = 1) AS snap_rows, count(*) FILTER (flag = 0) AS other_rows,
       avg(units_sold) FILTER (flag = 1) AS avg_snap_units,
       avg(units_sold) FILTER (flag = 0) AS avg_other_units,
       avg_snap_units / nullif(avg_other_units, 0) AS lift
FROM flagged
WHERE flag IN (0, 1) AND units_sold IS NOT NULL
GROUP BY state_id, cat_id
