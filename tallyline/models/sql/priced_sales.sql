-- The sales from which profit can be learned or estimated.
-- uses: sale_lines, repeated_order_totals
SELECT period, platform, order_code, sku, paid_at, revenue::DOUBLE AS revenue, profit::DOUBLE AS profit
FROM sale_lines ANTI JOIN repeated_order_totals USING (period, platform, order_code)
WHERE revenue > 0 AND quantity > 0 AND unit_cost > 0
