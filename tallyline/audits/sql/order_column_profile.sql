-- uses: raw_lines
WITH cells AS (
    SELECT * FROM raw_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (period))))
),
counted AS (SELECT *, count(value) OVER (PARTITION BY period, column_name, value) AS copies FROM cells),
expected AS (
    SELECT period, column_name FROM (VALUES ('本期'), ('上期')) periods(period), (DESCRIBE current_orders)
)
SELECT period, column_name, count(copies) AS row_count, count(copies) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(*) FILTER (NOT regexp_full_match(value, ' *') AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY copies DESC, value) AS top_value, coalesce(max(copies), 0) AS top_count
FROM expected LEFT JOIN counted USING (period, column_name)
GROUP BY period, column_name
