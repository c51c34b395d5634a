SELECT DISTINCT sku FROM new_listings WHERE sku IS NOT NULL
