SELECT DISTINCT sku FROM developed WHERE list_period = '本月' AND sku IS NOT NULL
