WITH sales AS (
    SELECT *, date - lag(date) OVER (PARTITION BY item_id, store_id ORDER BY date) AS gap
    FROM ${daily_totals}
    WHERE units > 0
)
SELECT item_id, store_id, count(*) AS sale_days, max(date) AS last_sale_date,
       list_reduce(list(units::DOUBLE ORDER BY date),
                   lambda s, x: s + (x - s) / 10) AS smoothed_size,
       list_reduce(list(gap::DOUBLE ORDER BY date) FILTER (gap IS NOT NULL),
                   lambda s, x: s + (x - s) / 10) AS smoothed_gap,
       smoothed_size / smoothed_gap AS daily_forecast
FROM sales
GROUP BY item_id, store_id
