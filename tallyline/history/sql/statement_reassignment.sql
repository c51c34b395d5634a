-- uses: creditable_lines, monthly_owners
WITH states AS (SELECT *, unnest(['202401', '202402']) AS owner_month FROM creditable_lines WHERE period = '本期')
SELECT platform, account, coalesce(lower(owner), '未指定') AS salesperson,
    count(*) FILTER (owner_month = '202401') AS lines_before, count(*) FILTER (owner_month = '202402') AS lines_after,
    coalesce(sum(if(owner_month = '202402', revenue, -revenue)), 0)::DOUBLE AS revenue_change,
    coalesce(sum(if(owner_month = '202402', profit, -profit)), 0)::DOUBLE AS profit_change
FROM states LEFT JOIN monthly_owners USING (owner_month, platform, owner_site, owner_key)
GROUP BY platform, account, salesperson
HAVING lines_before <> lines_after
