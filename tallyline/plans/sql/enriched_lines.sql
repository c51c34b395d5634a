-- This month's lines, adjusted and classified.
-- uses: rule_matches
SELECT order_type, platform, site, account, warehouse, order_code, sku, listed_seller, developer,
    CASE WHEN order_type = 'refund' THEN 0 ELSE revenue END AS revenue, item_id, profit, quantity,
    CASE WHEN order_type = 'resend' THEN 0 ELSE unit_cost END AS unit_cost, paid_at, country,
    CASE
        WHEN aged_by_sku OR aged_by_warehouse THEN '特定库龄'
        WHEN is_new THEN '新品'
        WHEN on_clearance THEN '当月转清仓'
        ELSE base_class
    END AS stock_class,
    CASE WHEN is_developed THEN '开发新品' ELSE '非开发新品' END AS developed_flag,
    quantity * CASE WHEN order_type = 'resend' THEN 0 ELSE unit_cost::DECIMAL(28, 4) END AS stock_value,
    coalesce(order_type NOT IN ('refund', 'resend'), true) AS is_sale
FROM rule_matches
