WITH daily_units AS ${daily_units_load},
pairs AS (
    SELECT store_id, wide.week_start_date IS NULL AS dropped, long.units_sold,
           long.units_sold IS DISTINCT FROM wide.units_sold AS other_units,
           [long.event_name_1, long.event_type_1, long.event_name_2, long.event_type_2]
               IS DISTINCT FROM
               [wide.event_name_1, wide.event_type_1, wide.event_name_2, wide.event_type_2]
               AS other_events
    FROM ${weekly_rollup} AS long
    LEFT JOIN ${matrix_weekly_rollup} AS wide
        USING (item_id, dept_id, cat_id, store_id, state_id, wm_yr_wk)
)
SELECT store_id, count(*) AS group_count, count(*) FILTER (dropped) AS dropped_groups,
       coalesce(sum(units_sold) FILTER (dropped), 0)::BIGINT AS dropped_units,
       count(*) FILTER (other_units AND NOT dropped) AS units_differ,
       count(*) FILTER (other_events AND NOT dropped) AS events_differ
FROM pairs
GROUP BY ALL
