-- The SKUs and weeks whose demand is forecast, with the units of the week before and of the week itself.
-- uses: sale_lines
SELECT week_start, sku,
    coalesce(sum(quantity) FILTER (paid_at >= week_start - 7 AND paid_at < week_start), 0)::BIGINT AS last_week_units,
    CASE WHEN week_start = DATE '2024-02-19'
        THEN coalesce(sum(quantity) FILTER (paid_at >= week_start AND paid_at < week_start + 7), 0)::BIGINT
    END AS actual_units
FROM sale_lines, (VALUES (DATE '2024-02-19'), (DATE '2024-02-26')) weeks(week_start)
WHERE sku IS NOT NULL AND quantity > 0
GROUP BY week_start, sku
HAVING bool_or(paid_at >= DATE '2024-01-01' AND paid_at < week_start)
