SELECT split, count(*) AS row_count, min(wm_yr_wk) AS first_week, max(wm_yr_wk) AS last_week
FROM ${split_features}
WHERE split IS NOT NULL
GROUP BY split
