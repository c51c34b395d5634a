-- uses: typed_orders
SELECT * REPLACE (if(order_type = 'refund', 0, revenue) AS revenue) FROM typed_orders
