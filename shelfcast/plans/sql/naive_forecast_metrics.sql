SELECT count(*) AS test_rows, avg(abs(lag_1_units - units_sold)) AS mae,
       sqrt(avg(pow(lag_1_units - units_sold, 2))) AS rmse
FROM ${split_features}
WHERE split = 'test' AND units_sold IS NOT NULL
