-- uses: typed_orders, account_assignments
SELECT l.*, salesperson AS account_owner
FROM typed_orders l LEFT JOIN account_assignments a ON a.platform = l.platform AND a.account = l.account
WHERE period = '本期' AND l.platform <> 'ebay'
