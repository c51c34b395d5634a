-- uses: bucketed_lines
SELECT date_trunc('hour', paid_at) AS hour_start, section, bucket, count(*) AS line_count,
    sum(coalesce(profit, 0))::DOUBLE AS profit, sum(coalesce(revenue, 0))::DOUBLE AS revenue,
    coalesce(sum(profit) FILTER (order_type = 'refund'), 0)::DOUBLE AS refund_amount
FROM bucketed_lines
WHERE period = '本期' AND paid_at IS NOT NULL
GROUP BY ALL
