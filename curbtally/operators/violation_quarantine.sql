-- with: _violations_parsed, clean_segments, _listings
WITH keys AS (
  SELECT DISTINCT street, borocode FROM _listings
), f AS (
  SELECT a.street, a.borocode, a.house_no, min(l.physical_id) AS physical_id
  FROM (SELECT DISTINCT street, borocode, house_no FROM _violations_parsed
        WHERE street IS NOT NULL AND house_no IS NOT NULL AND borocode IS NOT NULL) AS a
  JOIN _listings AS l ON a.street = l.street AND a.borocode = l.borocode
  WHERE (a.house_no % 2 = 0 AND a.house_no BETWEEN l.r_low AND l.r_high)
     OR (a.house_no % 2 = 1 AND a.house_no BETWEEN l.l_low AND l.l_high)
  GROUP BY ALL
)
SELECT summons_number, src_file, issue_date, violation_county, house_number, street_name, reason
FROM (
  SELECT v.*,
         CASE WHEN v.year IS NULL THEN 'bad_date'
              WHEN v.year NOT BETWEEN 2015 AND 2019 THEN 'year_out_of_range'
              WHEN v.borocode IS NULL THEN 'unknown_county'
              WHEN k.street IS NULL THEN 'unknown_street'
              WHEN v.house_no IS NULL THEN 'bad_house_number'
              WHEN f.physical_id IS NULL THEN 'no_range_match'
              WHEN f.physical_id = 0 THEN 'matched_segment_zero' END AS reason
  FROM _violations_parsed AS v
  LEFT JOIN keys AS k ON v.street = k.street AND v.borocode = k.borocode
  LEFT JOIN f ON v.street = f.street AND v.borocode = f.borocode AND v.house_no = f.house_no
)
WHERE reason IS NOT NULL
