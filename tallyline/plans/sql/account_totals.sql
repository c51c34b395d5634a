-- uses: account_report
SELECT account, revenue, profit FROM account_report
