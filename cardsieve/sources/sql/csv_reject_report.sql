SELECT file_name, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM line_outcomes
GROUP BY file_name, outcome
