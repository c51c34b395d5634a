-- uses: export_reports
SELECT * FROM export_reports WHERE output_name = 'site_report'
