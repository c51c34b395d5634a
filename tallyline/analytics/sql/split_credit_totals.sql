-- uses: creditable_lines, current_owners
WITH shares AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY platform, owner_site, owner_key) AS share
    FROM (SELECT DISTINCT platform, owner_site, owner_key, lower(owner) AS person FROM current_owners)
)
SELECT coalesce(person, '未指定') AS salesperson, fsum(coalesce(share, 1)) AS line_share,
    fsum(coalesce(share, 1) * coalesce(revenue, 0)) AS revenue, fsum(coalesce(share, 1) * coalesce(profit, 0)) AS profit
FROM creditable_lines LEFT JOIN shares USING (platform, owner_site, owner_key)
WHERE period = '本期'
GROUP BY ALL
