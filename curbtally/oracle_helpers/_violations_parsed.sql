-- Violation records with parsed fields: calendar year by month/day/leap-year
-- rules, borough by alias, house number with parts concatenated, street key.
SELECT summons_number, src_file, plate_id, violation_time, issue_date, violation_county, house_number, street_name,
       CASE WHEN shaped AND yy > 0 AND mm BETWEEN 1 AND 12 AND dd BETWEEN 1 AND
                 CASE WHEN mm = 2 THEN CASE WHEN (yy % 4 = 0 AND yy % 100 <> 0) OR yy % 400 = 0 THEN 29 ELSE 28 END
                      WHEN mm IN (4, 6, 9, 11) THEN 30 ELSE 31 END
            THEN yy END::INTEGER AS year,
       CASE WHEN violation_county IN ('NEW Y', 'NEWY', 'NY', 'MH', 'MAN') THEN 1
            WHEN violation_county IN ('BRONX', 'BX') THEN 2
            WHEN violation_county IN ('KINGS', 'KING', 'K') THEN 3
            WHEN violation_county IN ('QUEEN', 'QU', 'Q') THEN 4
            WHEN violation_county = 'R' THEN 5 END::INTEGER AS borocode,
       CASE WHEN house_number IS NULL OR house_number = '' THEN 0::BIGINT
            WHEN regexp_full_match(hn_joined, '[+]?[0-9]+') THEN TRY_CAST(hn_joined AS BIGINT) END AS house_no,
       CASE WHEN regexp_full_match(house_number, '[0-9-]*[0-9][0-9-]*')
            THEN TRY_CAST(replace(house_number, '-', '') AS BIGINT) END AS house_no_strict,
       lower(street_name) AS street
FROM (
  SELECT *,
         coalesce(regexp_full_match(issue_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), false) AS shaped,
         TRY_CAST(split_part(issue_date, '/', 1) AS INTEGER) AS mm,
         TRY_CAST(split_part(issue_date, '/', 2) AS INTEGER) AS dd,
         TRY_CAST(split_part(issue_date, '/', 3) AS INTEGER) AS yy,
         regexp_replace(house_number, '[ \t\n\x0B\f\r-]', '', 'g') AS hn_joined
  FROM parking_violations
)
