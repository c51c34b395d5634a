SELECT platform, account, salesperson FROM account_owners
WHERE owner_month = '202402' AND salesperson NOT IN ('未指定', '未分配')
