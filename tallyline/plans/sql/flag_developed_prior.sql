-- uses: typed_orders
SELECT *, if(sku IN (SELECT sku FROM developed WHERE list_period = '上月'), '开发新品', '非开发新品') AS developed_flag
FROM typed_orders
WHERE period = '上期'
