-- with: _violations_parsed
SELECT DISTINCT violation_county, borocode FROM _violations_parsed WHERE violation_county IS NOT NULL
