-- The typed lines of the reported platforms and real products.
-- uses: converted_lines
SELECT * FROM converted_lines
WHERE platform IN ('amazon', 'ebay', 'wish', 'shopee') AND (sku IS NULL OR sku NOT IN ('S3148030710', 'TEST1'))
