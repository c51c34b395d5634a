-- uses: classify_warehouse, clearance_skus
SELECT l.* REPLACE (if(paid_at >= effective_at, '当月转清仓', stock_class) AS stock_class)
FROM classify_warehouse l LEFT JOIN clearance_skus c ON c.sku = l.sku
