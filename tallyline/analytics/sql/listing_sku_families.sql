-- uses: net_lines
WITH RECURSIVE lines AS (SELECT * FROM net_lines SEMI JOIN products USING (sku)),
offers AS (SELECT DISTINCT platform, item_id, sku FROM lines WHERE item_id <> ''),
links AS (SELECT DISTINCT a.sku, b.sku AS other FROM offers a JOIN offers b USING (platform, item_id)),
reachable(sku, member) AS (
    SELECT DISTINCT sku, sku FROM lines
    UNION
    SELECT reachable.sku, other FROM reachable JOIN links ON links.sku = member
),
members AS (SELECT sku, min(member) AS family_sku, count(*) AS family_size FROM reachable GROUP BY sku),
families AS (
    SELECT family_sku, sum(coalesce(revenue, 0))::DOUBLE AS family_revenue,
        sum(coalesce(profit, 0))::DOUBLE AS family_profit
    FROM lines JOIN members USING (sku)
    GROUP BY family_sku
)
SELECT sku, family_sku, family_size, family_revenue, family_profit FROM members JOIN families USING (family_sku)
