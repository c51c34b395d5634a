-- uses: net_lines
WITH earners AS (
    SELECT sku, sum(revenue) AS earned FROM net_lines WHERE period = '本期' AND sku IS NOT NULL
    GROUP BY sku HAVING earned > 0
),
ranked AS (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(earned) OVER ranking AS so_far,
        sum(earned) OVER () AS overall
    FROM earners
    WINDOW ranking AS (ORDER BY earned DESC, sku)
)
SELECT sku, earned::DOUBLE AS revenue, revenue_rank, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
    CASE WHEN so_far - earned < 0.8 * overall THEN 'A' WHEN so_far - earned < 0.95 * overall THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
