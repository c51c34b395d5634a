-- uses: salesperson_scorecard
SELECT salesperson, loss_profit FROM salesperson_scorecard
