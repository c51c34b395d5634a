-- This month's typed lines with the base stock class, and whether each rule applies to them.
-- uses: typed_lines, clearance_skus
SELECT l.* EXCLUDE (period),
    CASE WHEN warehouse IN ('SH [上海奉贤仓]', 'WZC [温州仓]', 'SZC [深圳仓]') THEN '中仓' ELSE '海外仓' END AS base_class,
    l.paid_at >= c.effective_at AS on_clearance,
    platform = 'wish' AND l.sku IN (SELECT sku FROM new_listings) AS is_new,
    platform <> 'amazon' AND l.sku IN (SELECT stock_key FROM aged_stock WHERE list_scope = '其他平台') AS aged_by_sku,
    platform = 'amazon' AND warehouse || l.sku IN (SELECT stock_key FROM aged_stock WHERE list_scope = 'amazon')
        AS aged_by_warehouse,
    l.sku IN (SELECT sku FROM developed WHERE list_period = '本月') AS is_developed
FROM typed_lines l LEFT JOIN clearance_skus c ON c.sku = l.sku
WHERE period = '本期'
