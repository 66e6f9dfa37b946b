WITH valued AS (
    SELECT *, (sum(revenue) OVER chain)::DOUBLE / sum(units_sold) OVER chain AS chain_price
    FROM ${weekly_fact_build}
    WHERE units_sold > 0 AND sell_price > 0
    WINDOW chain AS (PARTITION BY item_id, wm_yr_wk)
)
SELECT store_id, wm_yr_wk, sum(revenue)::DECIMAL(34, 2) AS total_revenue,
       sum(units_sold * chain_price) AS revenue_at_chain_prices,
       total_revenue / revenue_at_chain_prices AS price_index
FROM valued
GROUP BY store_id, wm_yr_wk
