-- uses: credited_lines
SELECT platform, sum(coalesce(profit, 0))::DOUBLE AS profit, sum(coalesce(revenue, 0))::DOUBLE AS revenue,
    coalesce(sum(profit) FILTER (order_type = 'refund'), 0)::DOUBLE AS refund_amount,
    (sum(profit) FILTER (is_sale AND profit < 0))::DOUBLE AS loss_profit
FROM credited_lines
GROUP BY platform
