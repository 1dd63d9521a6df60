-- with: _violations_parsed
SELECT DISTINCT issue_date, year AS issue_year FROM _violations_parsed WHERE issue_date IS NOT NULL
