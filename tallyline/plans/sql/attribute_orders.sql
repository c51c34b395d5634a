-- uses: credited_lines
SELECT * EXCLUDE (is_sale, owner) REPLACE (
    revenue::DOUBLE AS revenue, profit::DOUBLE AS profit,
    unit_cost::DOUBLE AS unit_cost, stock_value::DOUBLE AS stock_value
)
FROM credited_lines
