-- uses: credited_lines, export_statement, export_reports
SELECT 'detail_' || platform AS output_name, count(*) AS row_count,
    sum(coalesce(revenue, 0))::DOUBLE AS revenue, sum(coalesce(profit, 0))::DOUBLE AS profit
FROM credited_lines
GROUP BY platform
UNION ALL SELECT * FROM export_statement
UNION ALL SELECT * REPLACE ('custom_statement' AS output_name) FROM export_statement
UNION ALL SELECT * FROM export_reports
