-- uses: developer_report
SELECT developer, c.revenue AS current_revenue, p.revenue AS prior_revenue,
    coalesce(c.revenue, 0) - coalesce(p.revenue, 0) AS revenue_change,
    revenue_change / nullif(abs(p.revenue), 0) AS revenue_growth,
    c.profit AS current_profit, p.profit AS prior_profit,
    coalesce(c.profit, 0) - coalesce(p.profit, 0) AS profit_change,
    profit_change / nullif(abs(p.profit), 0) AS profit_growth
FROM (SELECT * FROM developer_report WHERE period = '本期') c
FULL JOIN (SELECT * FROM developer_report WHERE period = '上期') p USING (developer)
