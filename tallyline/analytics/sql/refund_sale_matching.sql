-- uses: net_lines, sale_lines
SELECT r.order_type, r.platform, r.order_code, r.sku, r.paid_at, r.profit::DOUBLE AS profit,
    s.paid_at AS sale_paid_at, s.revenue::DOUBLE AS sale_revenue, s.profit::DOUBLE AS sale_profit,
    date_diff('second', s.paid_at, r.paid_at) AS lag_seconds
FROM (SELECT * FROM net_lines WHERE period = '本期' AND NOT is_sale) r
LEFT JOIN LATERAL (
    SELECT * FROM sale_lines c
    WHERE c.platform = r.platform AND c.order_code = r.order_code AND c.sku = r.sku
        AND c.order_code <> '' AND c.paid_at <= r.paid_at
    ORDER BY c.paid_at DESC, c.revenue DESC NULLS LAST, c.profit DESC NULLS LAST
    LIMIT 1
) s ON true
