-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY sku) AS baskets FROM basket_items)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.baskets AS orders_a, b.baskets AS orders_b,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.baskets, b.baskets
HAVING count(*) >= 3
