-- uses: net_lines
SELECT period, platform,
    CASE
        WHEN paid_at IS NULL THEN 'missing'
        WHEN paid_at < if(period = '本期', TIMESTAMP '2024-02-01', TIMESTAMP '2024-01-01') THEN 'before'
        WHEN paid_at >= if(period = '本期', TIMESTAMP '2024-02-26', TIMESTAMP '2024-02-01') THEN 'after'
        ELSE 'inside'
    END AS timing,
    count(*) AS line_count, sum(coalesce(revenue, 0))::DOUBLE AS revenue, sum(coalesce(profit, 0))::DOUBLE AS profit,
    min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at
FROM net_lines
GROUP BY ALL
