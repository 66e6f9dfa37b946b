WITH daily_units AS ${daily_units_load}
SELECT * FROM ${promo_stats}
