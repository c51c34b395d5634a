-- The typed lines, with no revenue on refunds.
-- uses: typed_lines
SELECT * REPLACE (CASE WHEN order_type = 'refund' THEN 0 ELSE revenue END AS revenue),
    coalesce(order_type NOT IN ('refund', 'resend'), true) AS is_sale
FROM typed_lines
