SELECT * FROM ${weekly_fact_build}
