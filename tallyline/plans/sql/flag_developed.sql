-- uses: typed_orders, developed_skus
SELECT *, if(sku IN (FROM developed_skus), '开发新品', '非开发新品') AS developed_flag
FROM typed_orders
WHERE period = '本期'
