-- The items with a sale in a period, and whether that period also refunds them.
-- uses: net_lines
SELECT period, platform, order_code, sku, count(*) FILTER (order_type = 'refund') > 0 AS refunded
FROM net_lines
WHERE order_code <> '' AND sku IS NOT NULL
GROUP BY ALL
HAVING bool_or(is_sale)
