-- uses: bucketed_lines
SELECT period, section, bucket,
    (row_number() OVER (PARTITION BY period ORDER BY bucket_rank, bucket))::INTEGER AS row_order,
    sum(coalesce(profit, 0))::DOUBLE AS profit, sum(coalesce(revenue, 0))::DOUBLE AS revenue,
    coalesce(sum(profit) FILTER (order_type = 'refund'), 0)::DOUBLE AS refund_amount
FROM bucketed_lines
GROUP BY period, section, bucket, bucket_rank
