SELECT report, report || '_March_2021' AS label, coalesce(row_count, 0) AS row_count,
    coalesce(total, 0)::DECIMAL(18, 2) AS total
FROM unnest(['Collection_method_with_collected_by', 'FIN_Data', 'Credit_Disbursement']) AS reports(report)
LEFT JOIN (FROM report_totals WHERE report_month = '2021-03') USING (report)
