-- uses: current_statement
SELECT * FROM current_statement
