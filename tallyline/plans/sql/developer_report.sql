-- uses: comparable_lines
SELECT period, developer, sum(coalesce(profit, 0))::DOUBLE AS profit, sum(coalesce(revenue, 0))::DOUBLE AS revenue
FROM comparable_lines
WHERE developed_flag = '开发新品' AND developer IS NOT NULL
GROUP BY period, developer
