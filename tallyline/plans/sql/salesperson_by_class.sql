-- uses: credited_lines
SELECT salesperson, stock_class,
    sum(coalesce(profit, 0))::DOUBLE AS profit, sum(coalesce(revenue, 0))::DOUBLE AS revenue
FROM credited_lines
GROUP BY salesperson, stock_class
