-- The valid ebay owner rows.
SELECT * FROM (
    SELECT 'UK' AS site, sku, owner_uk AS salesperson FROM products
    UNION ALL
    SELECT 'US', sku, owner_us FROM products
)
WHERE salesperson NOT IN ('未指定', '不做', '侵权', '危险品')
