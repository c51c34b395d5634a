-- The valid owner rows in January and February. Off ebay, the site is empty and the key is the account.
-- uses: listing_owners
SELECT owner_month, platform, '' AS owner_site, account AS owner_key, salesperson AS owner
FROM account_owners
WHERE platform IN ('amazon', 'wish', 'shopee') AND owner_month IN ('202401', '202402')
    AND salesperson NOT IN ('未指定', '未分配')
UNION ALL
SELECT unnest(['202401', '202402']), 'ebay', site, sku, salesperson FROM listing_owners
