-- uses: parsed_lines
SELECT * EXCLUDE (revenue_read, profit_read, quantity_read, unit_cost_read, paid_at_read),
    concat_ws(',',
        CASE WHEN trim(revenue, ' ') <> '' AND revenue_read IS NULL THEN 'revenue' END,
        CASE WHEN trim(profit, ' ') <> '' AND profit_read IS NULL THEN 'profit' END,
        CASE WHEN trim(quantity, ' ') <> '' AND quantity_read IS NULL THEN 'quantity' END,
        CASE WHEN trim(unit_cost, ' ') <> '' AND unit_cost_read IS NULL THEN 'unit_cost' END,
        CASE WHEN trim(paid_at, ' ') <> '' AND paid_at_read IS NULL THEN 'paid_at' END
    ) AS bad_columns
FROM parsed_lines
WHERE bad_columns <> ''
