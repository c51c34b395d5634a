-- uses: net_lines
SELECT warehouse, country, count(*) FILTER (is_sale) AS sale_lines,
    count(*) FILTER (order_type = 'refund') AS refund_lines, count(*) FILTER (order_type = 'resend') AS resend_lines,
    sum(coalesce(revenue, 0))::DOUBLE AS revenue, sum(coalesce(profit, 0))::DOUBLE AS profit,
    median(profit::DOUBLE / nullif(revenue, 0)::DOUBLE) FILTER (is_sale AND revenue > 0) AS median_margin
FROM net_lines
GROUP BY warehouse, country
