SELECT item_id, store_id, first_date, last_date, run_days, avg(units) AS daily_rate,
       run_days * daily_rate AS lost_units, exp(-lost_units) AS chance,
       next_sale_date IS NOT NULL AS recovered
FROM ${zero_runs} JOIN ${daily_totals} USING (item_id, store_id)
WHERE date BETWEEN first_date - 28 AND first_date - 1
GROUP BY item_id, store_id, first_date, last_date, run_days, next_sale_date
HAVING run_days * sum(units) >= 7 * count(*)
