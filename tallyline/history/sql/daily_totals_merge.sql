-- uses: owned_lines
SELECT paid_at::DATE AS pay_date, platform, salesperson, count(*) AS line_count,
    sum(coalesce(revenue, 0))::DOUBLE AS revenue, sum(coalesce(profit, 0))::DOUBLE AS profit,
    count(DISTINCT period)::INTEGER AS deliveries
FROM owned_lines
WHERE paid_at IS NOT NULL
GROUP BY ALL
