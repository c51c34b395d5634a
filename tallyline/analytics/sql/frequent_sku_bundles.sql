-- uses: basket_items
WITH RECURSIVE items AS (SELECT * FROM basket_items QUALIFY count(*) OVER (PARTITION BY basket) > 1),
singles AS (
    SELECT sku, list(basket) AS baskets, (SELECT count(DISTINCT basket) FROM items) AS counted
    FROM items
    GROUP BY sku
    HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT count(DISTINCT basket) FROM items)
),
bundles(skus, baskets, counted) AS (
    SELECT [sku], baskets, counted FROM singles
    UNION ALL
    SELECT list_append(b.skus, s.sku), list_intersect(b.baskets, s.baskets) AS shared, b.counted
    FROM bundles b JOIN singles s ON s.sku > b.skus[-1]
    WHERE len(shared) >= 5 AND 1000 * len(shared) >= b.counted
)
SELECT array_to_string(skus, '|') AS bundle, len(skus)::INTEGER AS sku_count, len(baskets) AS order_count,
    len(baskets) / counted AS support
FROM bundles
WHERE len(skus) > 1
