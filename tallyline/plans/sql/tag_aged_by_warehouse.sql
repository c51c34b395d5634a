-- uses: classify_warehouse, aged_stock_keys
SELECT * REPLACE (
    if(platform = 'amazon' AND warehouse || sku IN (FROM aged_stock_keys), '特定库龄', stock_class) AS stock_class
)
FROM classify_warehouse
