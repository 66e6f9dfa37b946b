-- Every run of consecutive dates without sales that follows a sale.
WITH totals AS ${daily_totals},
sales AS (SELECT * FROM totals WHERE units > 0),
zeros AS (
    SELECT *, date - row_number() OVER (PARTITION BY item_id, store_id ORDER BY date)::INT AS run
    FROM totals
    WHERE units = 0
), runs AS (
    SELECT item_id, store_id, min(date) AS first_date, max(date) AS last_date,
           count(*)::INT AS run_days
    FROM zeros
    GROUP BY item_id, store_id, run
)
SELECT r.*, a.date AS last_sale_date, b.date AS next_sale_date
FROM runs AS r
ASOF JOIN sales AS a ON r.item_id = a.item_id AND r.store_id = a.store_id AND first_date > a.date
ASOF LEFT JOIN sales AS b
    ON r.item_id = b.item_id AND r.store_id = b.store_id AND last_date < b.date
