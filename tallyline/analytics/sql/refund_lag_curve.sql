-- uses: refund_sale_matching
WITH lags AS (
    SELECT platform, lag_seconds // 86400 AS lag_days, profit::DECIMAL(38, 4) AS profit,
        cume_dist() OVER (PARTITION BY platform ORDER BY lag_seconds // 86400) AS share
    FROM refund_sale_matching
    WHERE order_type = 'refund' AND lag_seconds IS NOT NULL
)
SELECT platform, lag_days, count(*) AS refund_lines, coalesce(sum(profit), 0)::DOUBLE AS refund_amount,
    max(share) AS cumulative_share
FROM lags
GROUP BY platform, lag_days
