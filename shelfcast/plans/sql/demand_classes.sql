SELECT item_id, store_id, count(units) AS sale_days,
       (max(date) - min(date)) / nullif(sale_days - 1, 0) AS mean_gap_days, avg(units) AS mean_size,
       var_pop(units) / pow(mean_size, 2) AS size_variation,
       CASE WHEN sale_days = 0 THEN 'no_sales'
            WHEN sale_days = 1 THEN 'single_sale'
            WHEN 100 * sale_days * sum(units * units) >= 149 * sum(units) * sum(units)
                THEN if(mean_gap_days >= 1.32, 'lumpy', 'erratic')
            ELSE if(mean_gap_days >= 1.32, 'intermittent', 'smooth') END AS demand_class
FROM (SELECT DISTINCT item_id, store_id FROM daily_units)
LEFT JOIN (FROM ${daily_totals} WHERE units > 0) USING (item_id, store_id)
GROUP BY item_id, store_id
