-- This month's classified lines, credited.
-- uses: enriched_lines, current_owners
SELECT l.*, coalesce(lower(owner), '未指定') AS salesperson, owner
FROM enriched_lines l
LEFT JOIN current_owners o ON o.platform = l.platform
    AND owner_site = CASE WHEN l.platform = 'ebay' THEN site ELSE '' END
    AND owner_key = CASE WHEN l.platform = 'ebay' THEN sku ELSE account END
WHERE l.platform <> 'ebay' OR site IN ('UK', 'US')
