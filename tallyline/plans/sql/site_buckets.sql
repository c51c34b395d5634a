-- uses: bucketed_lines
SELECT * EXCLUDE (is_sale, owner_site, owner_key, owner, developed_flag, bucket_rank)
    REPLACE (revenue::DOUBLE AS revenue, profit::DOUBLE AS profit, unit_cost::DOUBLE AS unit_cost)
FROM bucketed_lines
WHERE period = '本期' AND section IN ('site', 'uk')
