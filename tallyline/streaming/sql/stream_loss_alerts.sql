-- uses: sale_lines
SELECT platform, sku, time_bucket(INTERVAL 6 HOUR, paid_at) - n * INTERVAL 6 HOUR AS span_start,
    count(*) AS sale_lines, count(*) FILTER (l.profit < 0) AS losing_lines, sum(l.profit)::DOUBLE AS profit
FROM sale_lines l, range(4) offsets(n)
WHERE period = '本期' AND sku IS NOT NULL AND paid_at IS NOT NULL AND l.profit IS NOT NULL
GROUP BY platform, sku, span_start
HAVING losing_lines >= 3 AND sum(l.profit) < 0
