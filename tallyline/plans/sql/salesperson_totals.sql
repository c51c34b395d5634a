-- uses: salesperson_scorecard
SELECT salesperson, profit, revenue FROM salesperson_scorecard
