WITH inputs AS (
    SELECT split, COLUMNS('^(lag_|rolling_|price_|sell_price|promo_flag|discount_|snap_)')::DOUBLE
    FROM ${split_features}
    WHERE split IS NOT NULL
), long AS (
    SELECT *, coalesce(given, 0) AS seen
    FROM inputs UNPIVOT INCLUDE NULLS (given FOR feature IN (COLUMNS(* EXCLUDE (split))))
)
SELECT feature, split, count(*) AS row_count, count(*) - count(given) AS null_rows,
       avg(seen) AS mean_value, stddev_pop(seen) AS std_value,
       min(seen) AS min_value, max(seen) AS max_value
FROM long
GROUP BY ALL
