-- uses: credited_lines
SELECT account, sum(coalesce(revenue, 0))::DOUBLE AS revenue, sum(coalesce(profit, 0))::DOUBLE AS profit,
    coalesce(sum(revenue) FILTER (warehouse LIKE '%FBA%'), 0)::DOUBLE AS fba_revenue,
    coalesce(sum(profit) FILTER (warehouse LIKE '%FBA%'), 0)::DOUBLE AS fba_profit
FROM credited_lines
WHERE account IS NOT NULL
GROUP BY account
