-- uses: typed_orders
SELECT DISTINCT * EXCLUDE (period) FROM typed_orders WHERE period = '本期'
