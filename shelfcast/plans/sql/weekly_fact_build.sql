WITH weeks AS ${weekly_rollup}
SELECT * FROM ${priced_weeks}
