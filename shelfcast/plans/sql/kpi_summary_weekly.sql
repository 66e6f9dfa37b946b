WITH totals AS ${weekly_totals}
SELECT coalesce(total_revenue, 0) AS total_revenue, coalesce(total_units, 0) AS total_units,
       (SELECT coalesce(avg(weekly_revenue), 0) FROM totals) AS avg_weekly_revenue,
       (SELECT coalesce(avg(weekly_units), 0) FROM totals) AS avg_weekly_units,
       unique_items, unique_stores
FROM ${kpi_summary}
