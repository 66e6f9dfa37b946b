SELECT * FROM ${zero_runs} WHERE run_days >= 7
