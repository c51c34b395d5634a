-- uses: typed_orders
SELECT * REPLACE (if(order_type = 'resend', 0, unit_cost) AS unit_cost) FROM typed_orders WHERE period = '本期'
