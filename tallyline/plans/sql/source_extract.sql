-- uses: typed_lines, current_owners
WITH entries AS (
    SELECT if(period = '本期', 'current_orders', 'prior_orders') AS extract_name, platform AS slice, sku AS key,
        order_code AS value, coalesce(profit, 0) AS profit
    FROM typed_lines
    UNION ALL
    SELECT 'account_owners', platform, owner_key, owner, NULL FROM current_owners WHERE platform <> 'ebay'
    UNION ALL
    SELECT 'site_owners', site, sku, salesperson, NULL FROM listing_owners
    UNION ALL
    SELECT 'titles', 'all', sku, product_title, NULL FROM products
)
SELECT extract_name, slice, count(*) AS row_count, count(DISTINCT key) AS key_count,
    count(DISTINCT value) AS value_count, sum(profit)::DOUBLE AS profit
FROM entries
GROUP BY ALL
