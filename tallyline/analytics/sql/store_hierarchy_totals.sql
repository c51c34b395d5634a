-- uses: credited_lines
SELECT (3 - grouping(platform) - grouping(site) - grouping(account))::INTEGER AS depth, platform, site, account,
    count(*) AS line_count, count(DISTINCT (platform, order_code)) FILTER (order_code <> '') AS order_count,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(profit), 0)::DOUBLE AS profit,
    coalesce(sum(profit), 0)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE AS margin
FROM credited_lines
GROUP BY ROLLUP (platform, site, account)
