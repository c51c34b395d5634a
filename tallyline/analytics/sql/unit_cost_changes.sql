-- uses: sale_lines
WITH daily AS (
    SELECT sku, paid_at::DATE AS valid_from, first(unit_cost ORDER BY paid_at DESC, unit_cost DESC) AS cost
    FROM sale_lines
    WHERE sku IS NOT NULL AND paid_at IS NOT NULL AND unit_cost > 0
    GROUP BY ALL
),
changes AS (
    SELECT *, lag(cost) OVER (PARTITION BY sku ORDER BY valid_from) AS previous
    FROM daily
    QUALIFY previous IS NULL OR previous <> cost
)
SELECT sku, valid_from, lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) AS valid_to,
    cost::DOUBLE AS unit_cost, previous::DOUBLE AS previous_cost
FROM changes
