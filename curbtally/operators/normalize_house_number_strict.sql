-- with: _violations_parsed
SELECT DISTINCT house_number, house_no_strict FROM _violations_parsed WHERE house_number IS NOT NULL
