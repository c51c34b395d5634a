-- uses: owned_lines
WITH ownerless AS (
    SELECT platform, CASE WHEN platform = 'ebay' THEN site END AS site, owner_key, count(*) AS line_count,
        sum(coalesce(revenue, 0))::DOUBLE AS revenue, sum(coalesce(profit, 0))::DOUBLE AS profit
    FROM owned_lines
    WHERE period = '本期' AND owner IS NULL
    GROUP BY ALL
)
SELECT platform, site, owner_key,
    CASE
        WHEN owner_key IS NULL THEN 'null_key'
        WHEN platform = 'ebay' AND EXISTS (SELECT 1 FROM products WHERE sku = owner_key) THEN 'placeholder'
        WHEN platform <> 'ebay' AND EXISTS (
            SELECT 1 FROM account_owners a
            WHERE a.platform = ownerless.platform AND account = owner_key AND owner_month = '202402'
        ) THEN 'placeholder'
        ELSE 'no_row'
    END AS reason,
    line_count, revenue, profit
FROM ownerless
