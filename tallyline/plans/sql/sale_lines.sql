-- The lines that are neither refunds nor resends.
-- uses: net_lines
SELECT * FROM net_lines WHERE is_sale
