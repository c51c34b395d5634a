-- uses: raw_lines
SELECT * EXCLUDE (period),
    count(*) FILTER (period = '本期') AS current_copies, count(*) FILTER (period = '上期') AS prior_copies
FROM raw_lines
GROUP BY ALL
HAVING count(*) > 1
