-- uses: net_lines
WITH versions AS (
    SELECT period, platform, order_code, sku, order_type, paid_at, count(*) AS copies,
        sum(coalesce(revenue, 0)) AS revenue, sum(coalesce(profit, 0)) AS profit
    FROM net_lines
    WHERE order_code <> ''
    GROUP BY ALL
)
SELECT c.platform, c.order_code, c.sku, c.order_type, c.paid_at, p.copies AS prior_copies, c.copies AS current_copies,
    c.revenue::DOUBLE AS current_revenue, p.profit::DOUBLE AS prior_profit, c.profit::DOUBLE AS current_profit,
    (c.profit * p.copies - p.profit * c.copies)::DOUBLE / (c.copies * p.copies) AS profit_change,
    (c.profit - p.profit)::DOUBLE - profit_change AS repeat_effect
FROM versions c
JOIN versions p ON p.platform = c.platform AND p.order_code = c.order_code AND p.sku IS NOT DISTINCT FROM c.sku
    AND p.order_type IS NOT DISTINCT FROM c.order_type AND p.paid_at IS NOT DISTINCT FROM c.paid_at
WHERE c.period = '本期' AND p.period = '上期'
