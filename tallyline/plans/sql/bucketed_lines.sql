-- The comparable lines, once for every bucket of the site report that they fit.
-- uses: comparable_lines
SELECT *, 'site' AS section, site AS bucket, 0 AS bucket_rank FROM comparable_lines
WHERE platform IN ('ebay', 'amazon', 'shopee') AND site IS NOT NULL
UNION ALL SELECT *, 'uk', '`UK', 1 FROM comparable_lines WHERE site IN ('UK', 'Amazon.co.uk')
UNION ALL SELECT *, 'uk', '`非UK', 2 FROM comparable_lines WHERE site IS NULL OR site NOT IN ('UK', 'Amazon.co.uk')
UNION ALL SELECT *, 'fba', 'amazon非FBA', 3 FROM comparable_lines
WHERE platform = 'amazon' AND (warehouse IS NULL OR warehouse NOT LIKE '%FBA%')
UNION ALL SELECT *, 'fba', 'amazonFBA', 4 FROM comparable_lines WHERE platform = 'amazon' AND warehouse LIKE '%FBA%'
UNION ALL SELECT *, 'warehouse', '中&温', 5 FROM comparable_lines
WHERE warehouse IN ('SHZZ [上海中转仓]', 'WZC [温州仓]', 'SH [上海奉贤仓]')
UNION ALL SELECT *, 'warehouse', 'FBA仓', 6 FROM comparable_lines WHERE warehouse LIKE '%FBA%'
UNION ALL SELECT *, 'warehouse', 'UK仓', 7 FROM comparable_lines
WHERE warehouse IN ('UK [英国仓]', '4PX-UK [4px英国仓]', '4PX-UK-LONDON [4px英国伦敦仓]')
UNION ALL SELECT *, 'warehouse', 'US仓', 8 FROM comparable_lines WHERE warehouse IN ('GSW [古斯美西仓]', 'GSE [古斯美东仓]')
UNION ALL SELECT *, 'warehouse', '深圳仓', 9 FROM comparable_lines WHERE warehouse = 'SZC [深圳仓]'
