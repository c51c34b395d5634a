-- uses: site_report_periods
SELECT * FROM site_report_periods WHERE section = 'fba'
