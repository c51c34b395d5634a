-- uses: site_report
SELECT section, bucket, c.revenue AS current_revenue, p.revenue AS prior_revenue,
    (coalesce(c.revenue, 0) - p.revenue) / nullif(abs(p.revenue), 0) AS revenue_growth,
    c.profit / nullif(c.revenue, 0) AS current_margin, p.profit / nullif(p.revenue, 0) AS prior_margin,
    (0 - c.refund_amount) / nullif(c.revenue, 0) AS current_refund_rate,
    (0 - p.refund_amount) / nullif(p.revenue, 0) AS prior_refund_rate
FROM (SELECT * FROM site_report WHERE period = '本期') c
FULL JOIN (SELECT * FROM site_report WHERE period = '上期') p USING (section, bucket)
