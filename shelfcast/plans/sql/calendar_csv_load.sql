SELECT file_name, line_no, cells['date']::DATE AS date, cells['wm_yr_wk']::INT AS wm_yr_wk,
       cells['weekday'] AS weekday, cells['wday']::INT AS wday, cells['month']::INT AS month,
       cells['year']::INT AS year, cells['d'] AS d,
       cells['event_name_1'] AS event_name_1, cells['event_type_1'] AS event_type_1,
       cells['event_name_2'] AS event_name_2, cells['event_type_2'] AS event_type_2,
       cells['snap_CA']::INT AS snap_ca, cells['snap_TX']::INT AS snap_tx,
       cells['snap_WI']::INT AS snap_wi
FROM ${parsed_csv_lines}
WHERE feed = 'calendar' AND good
