-- uses: sale_lines
WITH gaps AS (
    SELECT *, date_diff('second', lag(paid_at) OVER (PARTITION BY platform, account ORDER BY paid_at), paid_at) AS gap
    FROM sale_lines
    WHERE period = '本期' AND account IS NOT NULL AND paid_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 86400) OVER (PARTITION BY platform, account ORDER BY paid_at) AS spell FROM gaps
)
SELECT platform, account, min(paid_at) AS first_sale_at, max(paid_at) AS last_sale_at, count(*) AS sale_lines,
    sum(coalesce(revenue, 0))::DOUBLE AS revenue
FROM numbered
GROUP BY platform, account, spell
