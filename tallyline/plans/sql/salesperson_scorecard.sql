-- uses: credited_lines
SELECT salesperson, sum(coalesce(profit, 0))::DOUBLE AS profit, sum(coalesce(revenue, 0))::DOUBLE AS revenue,
    (sum(coalesce(stock_value, 0)) FILTER (stock_class = '特定库龄'))::DOUBLE AS aged_stock_value,
    (sum(profit) FILTER (is_sale AND profit < 0))::DOUBLE AS loss_profit,
    (sum(profit) FILTER (is_sale AND profit < 0 AND stock_class <> '特定库龄'))::DOUBLE AS regular_loss_profit
FROM credited_lines
GROUP BY salesperson
