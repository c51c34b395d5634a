-- uses: net_lines
SELECT platform, order_code, min(paid_at) FILTER (is_sale) AS ordered_at,
    count(DISTINCT sku) FILTER (is_sale) AS sku_count, count(DISTINCT warehouse) FILTER (is_sale) AS warehouse_count,
    coalesce(sum(revenue) FILTER (is_sale), 0)::DOUBLE AS revenue,
    coalesce(sum(profit) FILTER (is_sale), 0)::DOUBLE AS sale_profit, coalesce(sum(profit), 0)::DOUBLE AS net_profit,
    CASE
        WHEN count(*) FILTER (is_sale) = 0 THEN 'no_sale'
        WHEN count(*) FILTER (order_type = 'refund') > 0 THEN 'refunded'
        WHEN count(*) FILTER (order_type = 'resend') > 0 THEN 'resent'
        ELSE 'clean'
    END AS status
FROM net_lines
WHERE order_code <> ''
GROUP BY platform, order_code
