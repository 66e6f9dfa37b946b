WITH arrivals AS (
    SELECT store_id, make_timestamp(epoch_us(loaded_at))::DATE AS arrival_date,
           arrival_date - date AS delay
    FROM daily_units LEFT JOIN retail_calendar USING (d)
)
SELECT store_id, arrival_date, count(*) AS rows_received,
       count(*) - count(delay) AS unknown_day_rows, count(*) FILTER (delay > 1) AS late_rows,
       max(delay)::INT AS max_delay_days
FROM arrivals
GROUP BY ALL
