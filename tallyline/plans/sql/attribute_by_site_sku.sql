-- uses: typed_orders, listing_owners
SELECT l.*, salesperson AS listing_owner
FROM typed_orders l LEFT JOIN listing_owners o ON o.site = l.site AND o.sku = l.sku
WHERE period = '本期' AND platform = 'ebay' AND l.site IN ('UK', 'US')
