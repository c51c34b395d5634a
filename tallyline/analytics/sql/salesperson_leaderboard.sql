-- uses: comparable_lines
WITH results AS (
    SELECT period, platform, salesperson, sum(coalesce(profit, 0)) AS profit, sum(coalesce(revenue, 0)) AS revenue
    FROM comparable_lines
    GROUP BY ALL
),
ranked AS (
    SELECT *, (rank() OVER (PARTITION BY period, platform ORDER BY profit DESC))::INTEGER AS place
    FROM results
    WHERE salesperson <> '未指定'
)
SELECT c.platform, c.salesperson, c.profit::DOUBLE AS profit, c.revenue::DOUBLE AS revenue,
    c.revenue::DOUBLE / (
        SELECT nullif(sum(r.revenue), 0)::DOUBLE FROM results r WHERE r.period = '本期' AND r.platform = c.platform
    ) AS revenue_share,
    c.place AS profit_rank, p.place AS prior_rank, p.place - c.place AS rank_gain
FROM ranked c LEFT JOIN ranked p ON p.period = '上期' AND p.platform = c.platform AND p.salesperson = c.salesperson
WHERE c.period = '本期'
