-- uses: typed_lines
WITH unknown AS (
    SELECT sku, count(*) AS line_count,
        translate(trim(sku, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS typed
    FROM typed_lines ANTI JOIN products USING (sku)
    WHERE sku IS NOT NULL
    GROUP BY sku
),
known AS (
    SELECT DISTINCT sku AS candidate,
        translate(trim(sku, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS meant
    FROM products
),
-- DuckDB counts edits in bytes, of which a character has up to four.
nearby AS MATERIALIZED (SELECT * FROM unknown, known WHERE levenshtein(typed, meant) <= 4),
closest AS (
    -- One edit apart: equal up to some position, and equal again after skipping one character in either or both.
    SELECT sku, candidate, (typed <> meant)::INTEGER AS distance
    FROM nearby
    WHERE list_bool_or([
        left(typed, n) = left(meant, n)
            AND substr(typed, n + 1 + (length(typed) >= length(meant))::INTEGER)
                = substr(meant, n + 1 + (length(meant) >= length(typed))::INTEGER)
        FOR n IN range(length(typed) + 1)
    ])
    QUALIFY distance = min(distance) OVER (PARTITION BY sku)
)
SELECT sku, line_count, min(candidate) AS suggested_sku, min(distance) AS distance,
    count(candidate) AS candidate_count
FROM unknown LEFT JOIN closest USING (sku)
GROUP BY sku, line_count
