-- uses: credited_lines
SELECT salesperson, platform, account, order_code, sku, paid_at, stock_class,
    revenue::DOUBLE AS revenue, profit::DOUBLE AS profit, stock_class <> '特定库龄' AS regular
FROM credited_lines
WHERE is_sale AND profit < 0
