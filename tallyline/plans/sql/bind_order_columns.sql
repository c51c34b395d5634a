-- uses: raw_lines
SELECT * FROM raw_lines
