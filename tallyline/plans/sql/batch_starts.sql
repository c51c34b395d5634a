-- The active clearance batches.
SELECT batch,
    min(try_strptime(trim(effective_at, ' '), ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M', '%Y-%m-%d', '%Y%m%d'])) AS start
FROM clearance_batches
WHERE batch IS NOT NULL AND trim(effective_at, ' ') NOT LIKE '0000%'
    AND regexp_full_match(effective_at, ' *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d{4}/\d\d?/\d\d? \d\d?:\d\d|\d{8}) *')
GROUP BY batch
HAVING start IS NOT NULL
