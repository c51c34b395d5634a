-- uses: typed_orders
SELECT * FROM typed_orders WHERE period = '上期' AND paid_at < TIMESTAMP '2024-01-25'
