-- uses: typed_orders
SELECT *, if(warehouse IN ('SH [上海奉贤仓]', 'WZC [温州仓]', 'SZC [深圳仓]'), '中仓', '海外仓') AS stock_class
FROM typed_orders
WHERE period = '本期'
