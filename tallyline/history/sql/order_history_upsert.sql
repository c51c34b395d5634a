-- uses: typed_orders
WITH compared AS (
    SELECT *, count(DISTINCT period) OVER (PARTITION BY platform, order_code, sku, order_type, paid_at) = 2 AS in_both
    FROM typed_orders
    WHERE order_code <> ''
)
SELECT * EXCLUDE (period, in_both),
    CASE WHEN period = '上期' THEN 'kept' WHEN in_both THEN 'replaced' ELSE 'inserted' END AS merge_action
FROM compared
WHERE period = '本期' OR NOT in_both
