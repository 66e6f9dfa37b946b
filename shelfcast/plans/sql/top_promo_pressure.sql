WITH ranked AS (
    SELECT row_number() OVER (
               ORDER BY promo_weeks DESC, avg_discount_pct NULLS LAST, item_id, store_id
           )::INT AS rank_no,
           *
    FROM ${promo_pressure}
)
SELECT * REPLACE (coalesce(avg_discount_pct, 0) AS avg_discount_pct,
                  coalesce(avg_units, 0) AS avg_units,
                  coalesce(avg_revenue, 0) AS avg_revenue)
FROM ranked
WHERE rank_no <= 25
