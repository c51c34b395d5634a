-- uses: comparable_lines
SELECT salesperson, sum(coalesce(profit, 0))::DOUBLE AS profit, sum(coalesce(revenue, 0))::DOUBLE AS revenue
FROM comparable_lines
WHERE period = '上期'
GROUP BY salesperson
