SELECT row_number() OVER (
           ORDER BY promo_weeks DESC, avg_discount_pct DESC, item_id, store_id)::INT AS rank_no,
       *
FROM ${promo_stats}
QUALIFY rank_no <= 25
