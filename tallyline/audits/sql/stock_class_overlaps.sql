-- uses: rule_matches
WITH overruled AS (
    SELECT *, '特定库龄' AS stock_class, '新品' AS overruled_class FROM rule_matches
    WHERE is_new AND (aged_by_sku OR aged_by_warehouse)
    UNION ALL
    SELECT *, if(aged_by_sku OR aged_by_warehouse, '特定库龄', '新品'), '当月转清仓' FROM rule_matches
    WHERE on_clearance AND (aged_by_sku OR aged_by_warehouse OR is_new)
)
SELECT platform, stock_class, overruled_class, count(*) AS line_count,
    coalesce(sum(revenue) FILTER (order_type IS DISTINCT FROM 'refund'), 0)::DOUBLE AS revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit
FROM overruled
GROUP BY ALL
