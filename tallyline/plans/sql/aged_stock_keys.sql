SELECT DISTINCT stock_key FROM aged_stock WHERE list_scope = 'amazon' AND stock_key IS NOT NULL
