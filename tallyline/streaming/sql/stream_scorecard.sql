-- uses: salesperson_scorecard, credited_lines
SELECT *
FROM (SELECT salesperson, count(*) AS line_count FROM credited_lines GROUP BY salesperson)
JOIN salesperson_scorecard USING (salesperson)
