-- uses: current_owners, creditable_lines
WITH assigned AS (
    SELECT DISTINCT lower(owner) AS salesperson, platform, owner_site, owner_key, NOT EXISTS (
        SELECT 1 FROM creditable_lines l
        WHERE period = '本期' AND is_sale
            AND l.platform = o.platform AND l.owner_site = o.owner_site AND l.owner_key = o.owner_key
    ) AS idle
    FROM current_owners o
    WHERE owner_key IS NOT NULL
)
SELECT salesperson,
    count(*) FILTER (platform <> 'ebay') AS account_count,
    count(*) FILTER (platform <> 'ebay' AND idle) AS idle_accounts,
    count(*) FILTER (platform = 'ebay') AS listing_count,
    count(*) FILTER (platform = 'ebay' AND idle) AS idle_listings
FROM assigned
GROUP BY salesperson
