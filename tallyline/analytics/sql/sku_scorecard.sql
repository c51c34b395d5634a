-- uses: net_lines
SELECT sku, (SELECT min(product_title) FROM products p WHERE p.sku = l.sku) AS product_title,
    count(*) FILTER (is_sale) AS sale_lines, count(*) FILTER (order_type = 'refund') AS refund_lines,
    count(*) FILTER (order_type = 'resend') AS resend_lines,
    coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units,
    sum(coalesce(revenue, 0))::DOUBLE AS revenue, sum(coalesce(profit, 0))::DOUBLE AS profit,
    coalesce(sum(profit) FILTER (is_sale AND profit < 0), 0)::DOUBLE AS loss_profit,
    refund_lines / nullif(sale_lines, 0) AS refund_rate
FROM net_lines l
WHERE sku IS NOT NULL
GROUP BY sku
