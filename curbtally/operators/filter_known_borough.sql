-- with: _violations_parsed
SELECT summons_number, src_file, violation_county, borocode FROM _violations_parsed WHERE borocode IS NOT NULL
