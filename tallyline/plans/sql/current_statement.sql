-- uses: attribute_orders
SELECT l.*, product_title FROM attribute_orders l LEFT JOIN products p ON p.sku = l.sku
