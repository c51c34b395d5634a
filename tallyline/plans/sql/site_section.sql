-- uses: site_totals, uk_split
SELECT * FROM site_totals UNION ALL SELECT * FROM uk_split
