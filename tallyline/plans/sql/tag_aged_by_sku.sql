-- uses: classify_warehouse
WITH listed AS (SELECT stock_key FROM aged_stock WHERE list_scope = '其他平台')
SELECT * REPLACE (if(platform <> 'amazon' AND sku IN (FROM listed), '特定库龄', stock_class) AS stock_class)
FROM classify_warehouse
