-- uses: sale_lines
WITH days AS (
    SELECT sku, sum(quantity)::DOUBLE AS units, median(revenue::DOUBLE / quantity) AS price
    FROM sale_lines
    WHERE sku IS NOT NULL AND paid_at IS NOT NULL AND revenue > 0 AND quantity > 0
    GROUP BY sku, paid_at::DATE
)
SELECT sku, count(*) AS day_count,
    regr_slope(ln(units), ln(price)) AS elasticity, regr_intercept(ln(units), ln(price)) AS intercept
FROM days
GROUP BY sku
HAVING count(*) >= 20 AND max(price) > 1.01 * min(price)
