-- uses: site_report
SELECT * EXCLUDE (row_order) FROM site_report
