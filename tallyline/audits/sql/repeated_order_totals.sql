-- uses: sale_lines
SELECT period, platform, order_code, count(*) AS line_count, count(DISTINCT sku) AS sku_count,
    min(revenue)::DOUBLE AS line_revenue, (sum(revenue) - min(revenue))::DOUBLE AS excess_revenue
FROM sale_lines
WHERE order_code <> ''
GROUP BY period, platform, order_code
HAVING sku_count >= 2 AND count(revenue) = count(*) AND count(DISTINCT revenue) = 1 AND min(revenue) > 0
