-- uses: typed_orders
SELECT l.*, product_title FROM typed_orders l LEFT JOIN products p ON p.sku = l.sku WHERE period = '本期'
