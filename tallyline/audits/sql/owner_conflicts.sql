-- uses: current_owners, creditable_lines
WITH conflicts AS (
    SELECT platform, owner_site, owner_key, count(*) AS owner_rows,
        string_agg(DISTINCT lower(owner), '|' ORDER BY lower(owner)) AS salespeople
    FROM current_owners
    WHERE owner_key IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT platform, nullif(owner_site, '') AS site, owner_key, owner_rows, salespeople, count(period) AS line_count,
    (coalesce(sum(revenue), 0) * (owner_rows - 1))::DOUBLE AS excess_revenue,
    (coalesce(sum(profit), 0) * (owner_rows - 1))::DOUBLE AS excess_profit
FROM conflicts
LEFT JOIN (SELECT * FROM creditable_lines WHERE period = '本期') USING (platform, owner_site, owner_key)
GROUP BY platform, owner_site, owner_key, owner_rows, salespeople
