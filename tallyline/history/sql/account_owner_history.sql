-- uses: owner_snapshots
WITH numbered AS (
    SELECT *, owner_month[1:4]::INTEGER * 12 + owner_month[5:6]::INTEGER AS month_number
    FROM owner_snapshots
    WHERE salesperson IS NOT NULL
),
starts AS (
    SELECT *, month_number - 1 IS DISTINCT FROM lag(month_number) OVER person AS is_start
    FROM numbered
    WINDOW person AS (PARTITION BY platform, account, salesperson ORDER BY month_number)
),
runs AS (
    SELECT *, max(owner_month) FILTER (is_start) OVER person AS from_month
    FROM starts
    WINDOW person AS (PARTITION BY platform, account, salesperson ORDER BY month_number)
)
SELECT platform, account, salesperson, from_month, max(owner_month) AS to_month, count(*)::INTEGER AS month_count,
    bool_or(owner_month = '202402') AS is_current
FROM runs
GROUP BY ALL
