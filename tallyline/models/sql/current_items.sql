-- The items that are scored for refund risk.
-- uses: sold_items
SELECT * EXCLUDE (period) FROM sold_items WHERE period = '本期'
