-- uses: account_report, comparable_lines
WITH earlier AS (
    SELECT account, sum(coalesce(revenue, 0))::DOUBLE AS revenue, sum(coalesce(profit, 0))::DOUBLE AS profit
    FROM comparable_lines
    WHERE period = '上期' AND account IS NOT NULL
    GROUP BY account
)
SELECT account, c.revenue AS current_revenue, p.revenue AS prior_revenue,
    coalesce(c.revenue, 0) - coalesce(p.revenue, 0) AS revenue_change,
    revenue_change / nullif(abs(p.revenue), 0) AS revenue_growth,
    c.profit AS current_profit, p.profit AS prior_profit,
    coalesce(c.profit, 0) - coalesce(p.profit, 0) AS profit_change,
    profit_change / nullif(abs(p.profit), 0) AS profit_growth
FROM account_report c FULL JOIN earlier p USING (account)
