-- uses: net_lines, owner_snapshots
WITH decided AS (
    SELECT *, (
        SELECT max(owner_month) FROM owner_snapshots s
        WHERE s.platform = l.platform AND s.account = l.account AND s.owner_month <= strftime(l.paid_at, '%Y%m')
    ) AS owner_month
    FROM net_lines l
    WHERE platform <> 'ebay'
)
SELECT period, coalesce(salesperson, '未指定') AS salesperson, count(*) AS line_count,
    sum(coalesce(revenue, 0))::DOUBLE AS revenue, sum(coalesce(profit, 0))::DOUBLE AS profit
FROM decided
LEFT JOIN (SELECT * FROM owner_snapshots WHERE salesperson IS NOT NULL) USING (platform, account, owner_month)
GROUP BY ALL
