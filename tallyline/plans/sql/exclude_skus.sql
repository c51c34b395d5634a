-- uses: raw_lines
SELECT * FROM raw_lines WHERE sku IS NULL OR sku NOT IN ('S3148030710', 'TEST1')
