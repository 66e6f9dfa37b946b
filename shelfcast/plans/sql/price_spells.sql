WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY item_id, store_id ORDER BY wm_yr_wk)
              - row_number() OVER (PARTITION BY item_id, store_id, sell_price ORDER BY wm_yr_wk)
              AS run
    FROM ${current_prices}
    WHERE sell_price IS NOT NULL
), spells AS (
    SELECT item_id, store_id, min(wm_yr_wk) AS first_week, max(wm_yr_wk) AS last_week,
           count(*) AS priced_weeks, sell_price
    FROM marked
    GROUP BY item_id, store_id, sell_price, run
)
SELECT item_id, store_id, (row_number() OVER ordered)::INT AS spell_no, first_week, last_week,
       priced_weeks, sell_price, lag(sell_price) OVER ordered AS previous_price,
       lead(sell_price) OVER ordered IS NULL AS is_current
FROM spells
WINDOW ordered AS (PARTITION BY item_id, store_id ORDER BY first_week)
