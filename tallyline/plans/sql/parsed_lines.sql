-- The raw rows with what their numbers and times read as.
-- uses: raw_lines
SELECT *,
    CASE WHEN regexp_full_match(revenue, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN TRY_CAST(revenue AS DECIMAL(18, 4)) END AS revenue_read,
    CASE WHEN regexp_full_match(profit, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN TRY_CAST(profit AS DECIMAL(18, 4)) END AS profit_read,
    CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+(\.0+)? *')
        THEN TRY_CAST(quantity AS INTEGER) END AS quantity_read,
    CASE WHEN regexp_full_match(unit_cost, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN TRY_CAST(unit_cost AS DECIMAL(18, 4)) END AS unit_cost_read,
    CASE
        WHEN trim(paid_at, ' ') LIKE '0000%' THEN NULL
        WHEN regexp_full_match(paid_at, ' *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d{4}/\d\d?/\d\d? \d\d?:\d\d|\d{8}) *')
            THEN try_strptime(trim(paid_at, ' '), ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M', '%Y-%m-%d', '%Y%m%d'])
    END AS paid_at_read
FROM raw_lines
