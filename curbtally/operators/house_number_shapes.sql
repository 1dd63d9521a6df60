-- with: _violations_parsed
SELECT shape, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_values, min(house_number) AS example
FROM (
  SELECT house_number, n,
         CASE WHEN regexp_full_match(regexp_replace(house_number, '[ \t\n\x0B\f\r-]', '', 'g'), '[+]?[0-9]+') THEN 'overflow'
              WHEN regexp_matches(house_number, '[^\x00-\x7F]') THEN 'non_ascii'
              WHEN contains(house_number, '/') THEN 'fraction'
              WHEN contains(house_number, '.') THEN 'decimal'
              WHEN regexp_full_match(house_number, '[0-9][0-9 \t\n\x0B\f\r-]*[A-Za-z]+') THEN 'letter_suffix'
              WHEN regexp_full_match(house_number, '[A-Za-z]+') THEN 'letters_only'
              WHEN regexp_full_match(house_number, '[ \t\n\x0B\f\r+-]+') THEN 'signs_or_spaces'
              ELSE 'other' END AS shape
  FROM (SELECT house_number, any_value(house_no) AS house_no, count(*) AS n
        FROM _violations_parsed WHERE house_number IS NOT NULL GROUP BY house_number)
  WHERE house_no IS NULL
)
GROUP BY shape
