WITH centred AS (
    SELECT item_id, store_id,
           ln(sell_price) - avg(ln(sell_price)) OVER series AS x,
           ln(units_sold) - avg(ln(units_sold)) OVER series AS y,
           count(DISTINCT sell_price) OVER series AS prices
    FROM ${weekly_fact_build}
    WHERE units_sold > 0 AND sell_price > 0
    WINDOW series AS (PARTITION BY item_id, store_id)
)
SELECT item_id, count(*) AS row_count, count(DISTINCT store_id) AS store_count,
       CASE WHEN max(prices) > 1 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY ALL
