-- The sales whose profit is estimated.
-- uses: priced_sales
SELECT * EXCLUDE (period) FROM priced_sales WHERE period = '本期'
