WITH weeks AS ${matrix_weekly_rollup}
SELECT * FROM ${priced_weeks}
