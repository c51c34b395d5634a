-- uses: converted_lines
SELECT * REPLACE (revenue::DOUBLE AS revenue, profit::DOUBLE AS profit, unit_cost::DOUBLE AS unit_cost)
FROM converted_lines
