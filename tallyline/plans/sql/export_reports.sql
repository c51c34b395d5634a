-- uses: salesperson_scorecard, salesperson_by_class, account_report, developer_report, salesperson_prior, site_report
WITH report_rows AS (
    SELECT 'salesperson_scorecard' AS output_name, revenue, profit FROM salesperson_scorecard
    UNION ALL SELECT 'salesperson_by_class', revenue, profit FROM salesperson_by_class
    UNION ALL SELECT 'account_report', revenue, profit FROM account_report
    UNION ALL SELECT 'developer_current', revenue, profit FROM developer_report WHERE period = '本期'
    UNION ALL SELECT 'developer_prior', revenue, profit FROM developer_report WHERE period = '上期'
    UNION ALL SELECT 'salesperson_prior', revenue, profit FROM salesperson_prior
    UNION ALL SELECT 'site_report', revenue, profit FROM site_report
),
report_names AS (
    SELECT unnest([
        'salesperson_scorecard', 'salesperson_by_class', 'account_report',
        'developer_current', 'developer_prior', 'salesperson_prior', 'site_report'
    ]) AS output_name
)
SELECT output_name, count(revenue) AS row_count,
    coalesce(sum(revenue::DECIMAL(38, 4)), 0)::DOUBLE AS revenue,
    coalesce(sum(profit::DECIMAL(38, 4)), 0)::DOUBLE AS profit
FROM report_names LEFT JOIN report_rows USING (output_name)
GROUP BY output_name
