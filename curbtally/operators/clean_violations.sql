-- with: _violations_parsed
SELECT summons_number, src_file, year, borocode, house_no, street
FROM _violations_parsed
WHERE year BETWEEN 2015 AND 2019 AND borocode IS NOT NULL
