-- uses: credited_lines
SELECT platform || '20240226' AS file_stem, nullif(order_type, '') AS order_type, platform, nullif(site, '') AS site,
    nullif(account, '') AS account, nullif(warehouse, '') AS warehouse, nullif(order_code, '') AS order_code,
    nullif(sku, '') AS sku, nullif(listed_seller, '') AS listed_seller, nullif(developer, '') AS developer,
    revenue::DOUBLE AS revenue, nullif(item_id, '') AS item_id, profit::DOUBLE AS profit, quantity,
    unit_cost::DOUBLE AS unit_cost, paid_at, nullif(country, '') AS country, stock_class, developed_flag,
    stock_value::DOUBLE AS stock_value, nullif(owner, '') AS salesperson
FROM credited_lines
