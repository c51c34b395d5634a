-- uses: zero_resend_cost
SELECT *, (quantity * unit_cost::DECIMAL(28, 4))::DOUBLE AS stock_value FROM zero_resend_cost
