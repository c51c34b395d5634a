-- Every order row, typed.
-- uses: parsed_lines
SELECT period, order_type, platform, site, account, warehouse, order_code, sku, listed_seller, developer,
    revenue_read AS revenue, item_id, profit_read AS profit, quantity_read AS quantity,
    unit_cost_read AS unit_cost, paid_at_read AS paid_at, country
FROM parsed_lines
