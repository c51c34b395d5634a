SELECT * FROM current_orders WHERE platform IN ('amazon', 'ebay', 'wish', 'shopee')
