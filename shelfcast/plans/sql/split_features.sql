SELECT features.*, split
FROM ${numbered_features} AS features JOIN ${week_split} USING (wm_yr_wk)
