WITH items AS (
    SELECT item_id, coalesce(sum(revenue), 0)::DECIMAL(34, 2) AS total_revenue
    FROM ${weekly_fact_build}
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS rank_no,
       total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0) AS revenue_share,
       (sum(total_revenue) OVER ranking)::DOUBLE / nullif(sum(total_revenue) OVER (), 0)
           AS cumulative_share
FROM items
WINDOW ranking AS (ORDER BY total_revenue DESC, item_id)
