-- uses: load_statement_table
SELECT * FROM load_statement_table
