-- uses: comparable_lines
SELECT order_type, platform, site, account, warehouse, order_code, sku, listed_seller, developer,
    revenue::DOUBLE AS revenue, item_id, profit::DOUBLE AS profit, quantity, unit_cost::DOUBLE AS unit_cost,
    paid_at, country, developed_flag, salesperson
FROM comparable_lines
WHERE period = '上期'
