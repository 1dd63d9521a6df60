-- with: _violations_parsed
SELECT summons_number, src_file, year FROM _violations_parsed WHERE year BETWEEN 2015 AND 2019
