-- uses: sale_lines
WITH selling AS (
    SELECT DISTINCT sku, paid_at::DATE AS pay_date FROM sale_lines
    WHERE sku IS NOT NULL AND pay_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-25'
),
regular AS (SELECT sku, count(*) AS selling_days FROM selling GROUP BY sku HAVING count(*) >= 20),
calendar AS (SELECT *, DATE '2024-01-01' + n::INTEGER AS pay_date FROM regular, range(56) offsets(n)),
silences AS (
    SELECT *, (SELECT max(s.pay_date) FROM selling s WHERE s.sku = c.sku AND s.pay_date <= c.pay_date) AS last_sale
    FROM calendar c
)
SELECT sku, min(pay_date) AS gap_start, max(pay_date) AS gap_end, count(*)::INTEGER AS gap_days,
    max(pay_date) = DATE '2024-02-25' AS ongoing, selling_days
FROM silences
WHERE last_sale < pay_date
GROUP BY sku, selling_days, last_sale
HAVING count(*) >= 5
