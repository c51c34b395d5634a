-- uses: salesperson_scorecard
SELECT salesperson, regular_loss_profit FROM salesperson_scorecard
