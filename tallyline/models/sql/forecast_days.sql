-- The people and days whose revenue is forecast, with the actual revenue.
-- uses: daily_totals_merge
WITH people AS (
    SELECT DISTINCT origin_date, salesperson
    FROM daily_totals_merge, (VALUES (DATE '2024-02-19'), (DATE '2024-02-26')) origins(origin_date)
    WHERE pay_date >= DATE '2024-01-01' AND pay_date < origin_date
),
calendar AS (
    SELECT *, unnest(generate_series(origin_date, DATE '2024-02-29', INTERVAL 1 DAY))::DATE AS pay_date FROM people
)
SELECT origin_date, salesperson, pay_date,
    CASE WHEN pay_date <= DATE '2024-02-25' THEN coalesce(sum(revenue), 0) END AS actual_revenue
FROM calendar LEFT JOIN daily_totals_merge USING (salesperson, pay_date)
GROUP BY origin_date, salesperson, pay_date
