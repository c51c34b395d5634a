-- uses: creditable_lines, monthly_owners
WITH seen AS (
    SELECT *, strftime(run - INTERVAL 2 DAY, '%Y%m') AS owner_month
    FROM creditable_lines, generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-02-26', INTERVAL 1 DAY) runs(run)
    WHERE paid_at < if(period = '本期', run, run - INTERVAL 1 MONTH - INTERVAL 1 DAY)
)
SELECT run::DATE AS run_date, period, coalesce(lower(owner), '未指定') AS salesperson,
    sum(coalesce(profit, 0))::DOUBLE AS profit, sum(coalesce(revenue, 0))::DOUBLE AS revenue
FROM seen LEFT JOIN monthly_owners USING (owner_month, platform, owner_site, owner_key)
GROUP BY ALL
