-- uses: account_report
SELECT account, fba_revenue, fba_profit FROM account_report
