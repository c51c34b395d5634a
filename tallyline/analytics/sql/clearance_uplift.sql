-- uses: clearance_skus, sale_lines
WITH timed AS (
    SELECT *, paid_at >= effective_at - INTERVAL 7 DAY AND paid_at < effective_at AS is_before,
        paid_at >= effective_at AND paid_at < effective_at + INTERVAL 7 DAY AS is_after
    FROM clearance_skus LEFT JOIN sale_lines USING (sku)
)
SELECT sku, effective_at,
    coalesce(sum(quantity) FILTER (is_before), 0)::BIGINT AS units_before,
    coalesce(sum(quantity) FILTER (is_after), 0)::BIGINT AS units_after,
    coalesce(sum(revenue) FILTER (is_before), 0)::DOUBLE AS revenue_before,
    coalesce(sum(revenue) FILTER (is_after), 0)::DOUBLE AS revenue_after,
    coalesce(sum(profit) FILTER (is_before), 0)::DOUBLE AS profit_before,
    coalesce(sum(profit) FILTER (is_after), 0)::DOUBLE AS profit_after,
    CASE WHEN units_before > 0 THEN units_after / units_before - 1 END AS unit_uplift
FROM timed
GROUP BY sku, effective_at
