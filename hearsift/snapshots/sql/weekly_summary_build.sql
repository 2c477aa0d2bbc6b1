SELECT * EXCLUDE (row_change) FROM ({{weekly_summary_refresh}})
