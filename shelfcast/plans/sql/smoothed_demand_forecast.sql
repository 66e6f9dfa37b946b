WITH RECURSIVE histories AS (
    SELECT item_id, store_id, sum(units_sold)::DOUBLE AS units,
           row_number() OVER (PARTITION BY item_id, store_id ORDER BY wm_yr_wk) AS step,
           count(*) OVER (PARTITION BY item_id, store_id) AS week_count
    FROM daily_units JOIN retail_calendar USING (d)
    WHERE units_sold IS NOT NULL
    GROUP BY item_id, store_id, wm_yr_wk
), states AS (
    SELECT item_id, store_id, week_count, step, unnest(range(1, 10)) / 10 AS alpha,
           units AS level, 0::DOUBLE AS loss
    FROM histories
    WHERE step = 1
    UNION ALL
    SELECT h.item_id, h.store_id, h.week_count, h.step, alpha,
           level + alpha * (units - level), loss + pow(units - level, 2)
    FROM states AS s
    JOIN histories AS h ON h.item_id = s.item_id AND h.store_id = s.store_id AND h.step = s.step + 1
), best AS (
    SELECT * FROM states
    WHERE step = week_count
    QUALIFY loss <= (1 + 1e-9) * min(loss) OVER (PARTITION BY item_id, store_id)
)
SELECT item_id, store_id, week_count, alpha, level AS forecast_units,
       sqrt(loss / nullif(week_count - 1, 0)) AS rmse
FROM best
QUALIFY alpha = min(alpha) OVER (PARTITION BY item_id, store_id)
