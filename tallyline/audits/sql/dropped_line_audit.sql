-- uses: converted_lines
WITH reported AS (SELECT * FROM converted_lines WHERE platform IN ('amazon', 'ebay', 'wish', 'shopee')),
dropped AS (
    SELECT *, 'platform' AS reason, platform AS value,
        lower(trim(platform, ' ')) IN ('amazon', 'ebay', 'wish', 'shopee') AS near
    FROM (FROM converted_lines EXCEPT ALL FROM reported)
    UNION ALL
    SELECT *, 'sku', sku, false FROM reported WHERE sku IN ('S3148030710', 'TEST1')
    UNION ALL
    SELECT *, 'site', site, lower(trim(site, ' ')) IN ('uk', 'us') FROM reported
    WHERE platform = 'ebay' AND coalesce(site, '') NOT IN ('UK', 'US')
        AND coalesce(sku, '') NOT IN ('S3148030710', 'TEST1')
    UNION ALL
    SELECT *, 'paid_at', NULL, false FROM reported
    WHERE period = '上期' AND paid_at IS NULL AND (platform <> 'ebay' OR site IN ('UK', 'US'))
        AND coalesce(sku, '') NOT IN ('S3148030710', 'TEST1')
)
SELECT period, reason, value, coalesce(near, false) AS misspelled, count(*) AS line_count,
    coalesce(sum(revenue) FILTER (order_type IS DISTINCT FROM 'refund'), 0)::DOUBLE AS revenue,
    coalesce(sum(profit), 0)::DOUBLE AS profit
FROM dropped
GROUP BY ALL
