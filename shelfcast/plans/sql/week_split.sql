WITH codes AS (SELECT list(DISTINCT wm_yr_wk ORDER BY wm_yr_wk) AS codes FROM ${numbered_features}),
ranked AS (
    SELECT unnest(codes) AS wm_yr_wk, generate_subscripts(codes, 1)::INT AS wk_rank,
           len(codes) AS total_week_rows, codes[len(codes) * 4 // 5] AS max_train_week
    FROM codes
)
SELECT *, CASE wm_yr_wk <= max_train_week WHEN true THEN 'train' WHEN false THEN 'test' END AS split
FROM ranked
