-- uses: salesperson_scorecard
SELECT salesperson, aged_stock_value FROM salesperson_scorecard
