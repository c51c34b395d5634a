-- The distinct SKUs sold in each order.
-- uses: sale_lines
SELECT DISTINCT dense_rank() OVER (ORDER BY platform, order_code) AS basket, sku
FROM sale_lines
WHERE order_code <> '' AND sku <> ''
