-- uses: sale_lines
WITH cohorts AS (
    SELECT sku, if(bool_or(list_period = '上月'), '上月', '本月') AS cohort
    FROM developed
    WHERE list_period IN ('本月', '上月') AND sku IS NOT NULL
    GROUP BY sku
),
sales AS (
    SELECT *, count(developer) OVER (PARTITION BY sku, developer) AS mentions,
        paid_at < min(paid_at) OVER (PARTITION BY sku) + INTERVAL 14 DAY AS in_launch
    FROM sale_lines
    WHERE paid_at >= TIMESTAMP '2024-01-01' AND paid_at < TIMESTAMP '2024-02-26'
)
SELECT sku, cohort, first(developer ORDER BY mentions DESC, developer) AS developer, min(paid_at) AS first_sale_at,
    coalesce(sum(quantity) FILTER (in_launch), 0)::BIGINT AS launch_units,
    coalesce(sum(revenue) FILTER (in_launch), 0)::DOUBLE AS launch_revenue,
    coalesce(sum(profit) FILTER (in_launch), 0)::DOUBLE AS launch_profit,
    count(DISTINCT platform) FILTER (in_launch) AS launch_platforms
FROM cohorts LEFT JOIN sales USING (sku)
GROUP BY sku, cohort
