WITH dated AS (SELECT daily_units.*, date FROM daily_units LEFT JOIN retail_calendar USING (d)),
series AS (
    SELECT store_id, item_id, min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT [dept_id, cat_id, state_id]) AS paths
    FROM dated
    GROUP BY ALL
), absent AS (
    SELECT store_id
    FROM series JOIN retail_calendar ON date BETWEEN first_date AND last_date
    ANTI JOIN dated USING (store_id, item_id, date)
)
SELECT store_id, count(*) AS row_count, count(*) - count(date) AS unknown_day_rows,
       count(*) - count(units_sold) AS null_unit_rows,
       count(*) FILTER (units_sold < 0) AS negative_unit_rows,
       count(*) - count(DISTINCT [item_id, d]) AS surplus_rows,
       (SELECT count(*) FROM absent WHERE store_id = dated.store_id) AS missing_days,
       (SELECT count(*) FROM series WHERE store_id = dated.store_id AND paths > 1)
           AS unstable_series
FROM dated
GROUP BY store_id
