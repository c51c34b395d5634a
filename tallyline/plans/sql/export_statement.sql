-- uses: credited_lines
SELECT 'current_statement' AS output_name, count(*) AS row_count,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(profit), 0)::DOUBLE AS profit
FROM credited_lines LEFT JOIN products USING (sku)
