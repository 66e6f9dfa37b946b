WITH sent AS (
    SELECT cells['store_id'] AS store_id, cells['item_id'] AS item_id,
           try_cast(cells['wm_yr_wk'] AS INT) AS wm_yr_wk,
           try_cast(cells['sell_price'] AS DECIMAL(16, 6)) AS sent_price, true AS sent
    FROM ${parsed_csv_lines}
    WHERE feed = 'sell_prices' AND good
    QUALIFY 1 = row_number() OVER (
        PARTITION BY store_id, item_id, wm_yr_wk ORDER BY file_name DESC, line_no DESC)
), units AS (
    SELECT item_id, store_id, wm_yr_wk, sum(units_sold)::BIGINT AS new_units
    FROM ${daily_units_restatement_merge} JOIN retail_calendar USING (d)
    GROUP BY ALL
), reported AS (
    SELECT item_id, store_id, wm_yr_wk, sum(units_sold) AS old_units, sum(revenue) AS old_revenue,
           true AS known
    FROM ${weekly_fact_build}
    GROUP BY ALL
), compared AS (
    SELECT *, new_units * if(sent, sent_price, sell_price) AS new_revenue
    FROM units
    LEFT JOIN sent USING (item_id, store_id, wm_yr_wk)
    LEFT JOIN ${current_prices} USING (item_id, store_id, wm_yr_wk)
    LEFT JOIN reported USING (item_id, store_id, wm_yr_wk)
)
SELECT store_id, wm_yr_wk, count(*) AS item_count, count(*) - count(known) AS new_items,
       count(known) FILTER (old_units IS DISTINCT FROM new_units
                            OR old_revenue IS DISTINCT FROM new_revenue) AS changed_items,
       sum(old_units)::BIGINT AS reported_units, sum(new_units)::DECIMAL(28, 6) AS restated_units,
       sum(old_revenue)::DECIMAL(34, 2) AS reported_revenue,
       sum(new_revenue)::DECIMAL(38, 6) AS restated_revenue
FROM compared
GROUP BY store_id, wm_yr_wk
