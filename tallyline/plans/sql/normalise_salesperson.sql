-- uses: owned_lines
SELECT * EXCLUDE (is_sale, owner_site, owner_key, owner)
    REPLACE (revenue::DOUBLE AS revenue, profit::DOUBLE AS profit, unit_cost::DOUBLE AS unit_cost)
FROM owned_lines
WHERE period = '本期'
