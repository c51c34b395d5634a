-- uses: comparable_lines
WITH days AS (SELECT n::INTEGER AS n FROM range(25) offsets(n)),
lines AS (
    SELECT salesperson, period, revenue, profit,
        paid_at::DATE - if(period = '本期', DATE '2024-02-01', DATE '2024-01-01') AS paid
    FROM comparable_lines
)
SELECT salesperson, DATE '2024-02-01' + n AS pay_date,
    coalesce(sum(revenue) FILTER (period = '本期' AND paid = n), 0)::DOUBLE AS revenue,
    coalesce(sum(profit) FILTER (period = '本期' AND paid = n), 0)::DOUBLE AS profit,
    coalesce(sum(revenue) FILTER (period = '本期' AND paid BETWEEN 0 AND n), 0)::DOUBLE AS revenue_to_date,
    coalesce(sum(profit) FILTER (period = '本期' AND paid BETWEEN 0 AND n), 0)::DOUBLE AS profit_to_date,
    CASE WHEN n < 24 THEN coalesce(sum(revenue) FILTER (period = '上期' AND paid BETWEEN 0 AND n), 0)::DOUBLE END
        AS prior_revenue_to_date
FROM lines, days
GROUP BY salesperson, n
