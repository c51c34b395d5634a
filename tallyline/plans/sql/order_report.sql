-- uses: site_report
SELECT * FROM site_report ORDER BY period <> '本期', row_order
