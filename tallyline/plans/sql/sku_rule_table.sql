-- uses: clearance_skus
WITH listed AS (
    SELECT sku, 'new' AS list FROM new_listings
    UNION SELECT sku, 'clearance' FROM clearance_skus
    UNION SELECT sku, list_period FROM developed WHERE list_period IN ('本月', '上月')
    UNION SELECT stock_key, 'aged' FROM aged_stock WHERE list_scope = '其他平台'
)
SELECT sku, bool_or(list = 'new') AS new_listing, bool_or(list = '本月') AS developed_current,
    bool_or(list = '上月') AS developed_prior, bool_or(list = 'aged') AS aged,
    (SELECT effective_at FROM clearance_skus c WHERE c.sku = listed.sku) AS clearance_at,
    EXISTS (SELECT 1 FROM products p WHERE p.sku = listed.sku) AS in_catalog
FROM listed
WHERE sku IS NOT NULL
GROUP BY sku
