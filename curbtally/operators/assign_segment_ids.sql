-- with: clean_violations, clean_segments, _listings, _fits
SELECT v.summons_number, v.src_file, v.year, v.borocode, v.house_no, v.street, f.physical_id
FROM clean_violations AS v
LEFT JOIN (SELECT street, borocode, house_no, min(physical_id) AS physical_id FROM _fits GROUP BY ALL) AS f
  ON v.street = f.street AND v.borocode = f.borocode AND v.house_no = f.house_no
