WITH accepted AS (
    SELECT request_id, new_price, state.*,
           if(lag_1_price > 0, lag_1_price, sell_price) AS previous,
           if(base_sum > 0, base_sum, sell_price) AS total,
           if(base_sum > 0, base_count, 1) AS n
    FROM ${price_guardrails} JOIN ${last_feature_rows} AS state USING (item_id, store_id)
    WHERE status = 'ok'
)
SELECT request_id, coalesce(COLUMNS('^(lag_.|rolling_4w)_units'), 0)::DOUBLE,
       new_price::DOUBLE AS sell_price, previous::DOUBLE AS lag_1_price,
       total::DOUBLE / n AS rolling_4w_price_mean,
       (new_price - previous)::DOUBLE / previous AS price_change_pct_1w,
       (new_price * n - total)::DOUBLE / total AS price_vs_rolling_4w_pct,
       (new_price * n < total)::DOUBLE AS promo_flag,
       greatest(total - new_price * n, 0)::DOUBLE / total AS discount_pct,
       coalesce(snap_flag, 0)::DOUBLE AS snap_flag
FROM accepted
