-- All the margins whose quantiles are estimated.
-- uses: enriched_lines
SELECT platform, stock_class, list(profit / revenue) AS margins
FROM enriched_lines
WHERE is_sale AND revenue > 0 AND profit IS NOT NULL
GROUP BY platform, stock_class
