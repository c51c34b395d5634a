-- uses: typed_lines, sale_lines
SELECT platform, order_code, sku, s.paid_at AS sale_paid_at, r.paid_at AS refund_paid_at,
    s.profit::DOUBLE AS sale_profit, r.profit::DOUBLE AS refund_profit
FROM sale_lines s JOIN typed_lines r USING (platform, order_code, sku)
WHERE r.order_type = 'refund' AND order_code <> '' AND r.paid_at BETWEEN s.paid_at AND s.paid_at + INTERVAL 30 DAY
