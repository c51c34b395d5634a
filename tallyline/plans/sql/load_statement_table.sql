-- uses: current_statement
SELECT order_type AS orderType, platform, site, account, warehouse, order_code AS orderCode, sku,
    listed_seller AS seller, developer, revenue AS saleroom, item_id AS itemID, profit AS profits,
    quantity AS number, unit_cost AS purchasePrice, paid_at AS paytime, country, stock_class AS sortingdepot,
    developed_flag AS newon, stock_value AS value, salesperson AS sales, product_title AS productitle
FROM current_statement
