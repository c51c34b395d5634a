-- uses: credited_lines
WITH results AS (
    SELECT salesperson, sku, sum(coalesce(profit, 0)) AS profit, sum(coalesce(revenue, 0)) AS revenue
    FROM credited_lines
    WHERE sku IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT *, 'best' AS side, row_number() OVER (PARTITION BY salesperson ORDER BY profit DESC, sku) AS place
    FROM results WHERE profit > 0
    UNION ALL
    SELECT *, 'worst', row_number() OVER (PARTITION BY salesperson ORDER BY profit, sku)
    FROM results WHERE profit < 0
)
SELECT salesperson, side, place::INTEGER AS place, sku,
    (SELECT min(product_title) FROM products p WHERE p.sku = placed.sku) AS product_title,
    profit::DOUBLE AS profit, revenue::DOUBLE AS revenue
FROM placed
WHERE place <= 5
