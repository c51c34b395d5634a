-- uses: raw_lines
SELECT * FROM raw_lines WHERE platform IN ('amazon', 'ebay', 'wish', 'shopee')
