SELECT * FROM report_totals WHERE report_month < '2021-04'
