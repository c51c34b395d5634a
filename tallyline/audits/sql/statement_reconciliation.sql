-- uses: converted_lines, typed_lines, net_lines, creditable_lines, credited_lines
WITH stages(stage_number, stage, line_count, revenue, profit) AS (
    SELECT 1, 'raw', count(*), sum(revenue), sum(profit) FROM converted_lines WHERE period = '本期'
    UNION ALL
    SELECT 2, 'platforms', count(*), sum(revenue), sum(profit) FROM converted_lines
    WHERE period = '本期' AND platform IN ('amazon', 'ebay', 'wish', 'shopee')
    UNION ALL SELECT 3, 'skus', count(*), sum(revenue), sum(profit) FROM typed_lines WHERE period = '本期'
    UNION ALL SELECT 4, 'refunds', count(*), sum(revenue), sum(profit) FROM net_lines WHERE period = '本期'
    UNION ALL SELECT 5, 'sites', count(*), sum(revenue), sum(profit) FROM creditable_lines WHERE period = '本期'
    UNION ALL SELECT 6, 'owners', count(*), sum(revenue), sum(profit) FROM credited_lines
    UNION ALL SELECT 7, 'titles', count(*), sum(revenue), sum(profit) FROM credited_lines LEFT JOIN products USING (sku)
),
filled AS (SELECT * REPLACE (coalesce(revenue, 0) AS revenue, coalesce(profit, 0) AS profit) FROM stages)
SELECT s.stage_number, s.stage, s.line_count, s.revenue::DOUBLE AS revenue, s.profit::DOUBLE AS profit,
    s.line_count - p.line_count AS line_change, (s.revenue - p.revenue)::DOUBLE AS revenue_change,
    (s.profit - p.profit)::DOUBLE AS profit_change
FROM filled s LEFT JOIN filled p ON p.stage_number = s.stage_number - 1
