-- The net lines of both periods that can be credited, with the key they are owned through.
-- uses: net_lines
SELECT *,
    CASE WHEN platform = 'ebay' THEN site ELSE '' END AS owner_site,
    CASE WHEN platform = 'ebay' THEN sku ELSE account END AS owner_key
FROM net_lines
WHERE platform <> 'ebay' OR site IN ('UK', 'US')
