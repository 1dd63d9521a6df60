-- with: clean_violations, clean_segments, _listings, _fits
SELECT street, borocode, house_no, physical_id FROM _fits
