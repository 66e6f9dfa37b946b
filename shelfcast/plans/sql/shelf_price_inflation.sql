WITH priced AS (
    FROM ${current_prices} WHERE sell_price > 0
), listed AS (
    SELECT item_id, store_id, wm_yr_wk
    FROM (SELECT item_id, store_id, min(wm_yr_wk) AS first_week, max(wm_yr_wk) AS last_week
          FROM priced GROUP BY ALL)
    JOIN (SELECT DISTINCT store_id, wm_yr_wk FROM priced) USING (store_id)
    WHERE wm_yr_wk BETWEEN first_week AND last_week
), changes AS (
    SELECT store_id, wm_yr_wk,
           sell_price::DOUBLE
               / lag(sell_price) OVER (PARTITION BY item_id, store_id ORDER BY wm_yr_wk) AS factor
    FROM listed ASOF JOIN priced USING (item_id, store_id, wm_yr_wk)
), steps AS (
    SELECT store_id, wm_yr_wk, count(factor) AS compared_items,
           count(*) FILTER (factor > 1) AS raised_items, count(*) FILTER (factor < 1) AS cut_items,
           coalesce(geomean(factor), 1) - 1 AS weekly_change
    FROM changes
    GROUP BY store_id, wm_yr_wk
)
SELECT *, product(1 + weekly_change) OVER (PARTITION BY store_id ORDER BY wm_yr_wk) AS price_index
FROM steps
