-- Both order tables as delivered.
SELECT '本期' AS period, * FROM current_orders
UNION ALL
SELECT '上期' AS period, * FROM prior_orders
