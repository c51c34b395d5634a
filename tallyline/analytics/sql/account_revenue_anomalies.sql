-- uses: net_lines
WITH daily AS (
    SELECT platform, account, paid_at::DATE AS pay_date, sum(revenue) AS revenue FROM net_lines GROUP BY ALL
),
calendar AS (
    SELECT DISTINCT platform, account, DATE '2024-02-01' + n::INTEGER AS pay_date
    FROM daily, range(-28, 25) offsets(n)
    WHERE account IS NOT NULL
),
histories AS (
    -- In ten-thousandths, so that halves and quarters stay exact as doubles.
    SELECT platform, account, pay_date, (coalesce(revenue, 0) * 10000)::HUGEINT::DOUBLE AS amount,
        list(amount) OVER (
            PARTITION BY platform, account ORDER BY pay_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM calendar LEFT JOIN daily USING (platform, account, pay_date)
),
centred AS (SELECT *, list_median(earlier) AS usual FROM histories WHERE pay_date >= DATE '2024-02-01'),
scaled AS (SELECT *, list_median([abs(past - usual) FOR past IN earlier]) AS deviation FROM centred)
SELECT platform, account, pay_date, amount / 10000 AS revenue, usual / 10000 AS usual_revenue,
    deviation / 10000 AS spread, (amount - usual) / deviation AS score
FROM scaled
WHERE deviation > 0 AND abs(amount - usual) > 5 * deviation
