-- The owner rows of real months, with placeholders as null.
SELECT DISTINCT platform, account, owner_month,
    CASE WHEN salesperson NOT IN ('未指定', '未分配') THEN lower(salesperson) END AS salesperson
FROM account_owners
WHERE platform IS NOT NULL AND account IS NOT NULL
    AND regexp_full_match(owner_month, '\d{4}(0[1-9]|1[012])') AND owner_month NOT LIKE '0000%'
