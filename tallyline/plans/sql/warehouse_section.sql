-- uses: amazon_fba_split, warehouse_group_totals
SELECT * FROM amazon_fba_split UNION ALL SELECT * FROM warehouse_group_totals
