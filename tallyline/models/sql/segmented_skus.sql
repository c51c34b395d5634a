-- The SKUs that are put into segments, with the figures that place them.
-- uses: sale_lines
SELECT sku, count(*) AS sale_lines, avg(revenue) AS mean_revenue, sum(profit) / sum(revenue) AS margin
FROM sale_lines
WHERE sku IS NOT NULL AND profit IS NOT NULL AND revenue > 0
GROUP BY sku
HAVING count(*) >= 5
