-- uses: raw_lines, batch_starts
WITH entries(list_name, sheet, entry, copies) AS (
    SELECT 'new_listings', NULL, sku, count(*) FROM new_listings GROUP BY sku
    UNION ALL SELECT 'clearance_items', batch, sku, count(*) FROM clearance_items GROUP BY batch, sku
    UNION ALL SELECT 'developed', list_period, sku, count(*) FROM developed GROUP BY list_period, sku
    UNION ALL SELECT 'aged_stock', list_scope, stock_key, count(*) FROM aged_stock GROUP BY list_scope, stock_key
),
stock AS (SELECT warehouse || sku AS stock_key FROM (SELECT DISTINCT warehouse FROM raw_lines), products),
problems AS (
    SELECT *, 'blank' AS problem FROM entries WHERE entry IS NULL OR trim(entry, ' ') = ''
    UNION ALL
    SELECT *, 'repeated' FROM entries WHERE trim(entry, ' ') <> '' AND copies > 1
    UNION ALL
    SELECT *, 'unknown' FROM entries
    WHERE trim(entry, ' ') <> '' AND NOT CASE
        WHEN list_name = 'aged_stock' AND sheet = 'amazon' THEN EXISTS (SELECT 1 FROM stock WHERE stock_key = entry)
        ELSE EXISTS (SELECT 1 FROM products WHERE sku = entry)
    END
    UNION ALL
    SELECT *, 'unread_sheet' FROM entries
    WHERE CASE list_name
        WHEN 'clearance_items' THEN sheet NOT IN (SELECT batch FROM batch_starts)
        WHEN 'developed' THEN sheet NOT IN ('本月', '上月')
        WHEN 'aged_stock' THEN sheet NOT IN ('amazon', '其他平台')
    END
)
SELECT list_name, sheet, entry, problem, copies FROM problems
