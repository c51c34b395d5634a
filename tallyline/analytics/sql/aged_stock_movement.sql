-- uses: enriched_lines
WITH entries AS (SELECT DISTINCT * FROM aged_stock WHERE list_scope IN ('amazon', '其他平台') AND stock_key IS NOT NULL)
SELECT list_scope, stock_key, count(platform) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(stock_value), 0)::DOUBLE AS stock_value, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit, max(paid_at) AS last_paid_at
FROM entries
LEFT JOIN enriched_lines ON list_scope = if(platform = 'amazon', 'amazon', '其他平台')
    AND stock_key = if(platform = 'amazon', warehouse || sku, sku)
GROUP BY list_scope, stock_key
