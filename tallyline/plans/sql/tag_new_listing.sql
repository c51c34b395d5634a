-- uses: classify_warehouse
SELECT * REPLACE (if(platform = 'wish' AND sku IN (SELECT sku FROM new_listings), '新品', stock_class) AS stock_class)
FROM classify_warehouse
