-- The credited lines of this month and of the matching part of last month, each flagged by its own month's list.
-- uses: owned_lines
SELECT *,
    CASE WHEN EXISTS (
        SELECT 1 FROM developed d
        WHERE d.sku = l.sku AND list_period = CASE period WHEN '本期' THEN '本月' ELSE '上月' END
    ) THEN '开发新品' ELSE '非开发新品' END AS developed_flag
FROM owned_lines l
WHERE period = '本期' OR paid_at < TIMESTAMP '2024-01-25'
