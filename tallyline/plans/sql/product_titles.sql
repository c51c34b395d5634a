SELECT sku, product_title FROM products
