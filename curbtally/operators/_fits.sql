-- with: clean_violations, clean_segments, _listings
-- Plain range join: every distinct clean address against every listing of its key.
SELECT DISTINCT a.street, a.borocode, a.house_no, l.physical_id
FROM (SELECT DISTINCT street, borocode, house_no FROM clean_violations
      WHERE street IS NOT NULL AND house_no IS NOT NULL) AS a
JOIN _listings AS l ON a.street = l.street AND a.borocode = l.borocode
WHERE (a.house_no % 2 = 0 AND a.house_no BETWEEN l.r_low AND l.r_high)
   OR (a.house_no % 2 = 1 AND a.house_no BETWEEN l.l_low AND l.l_high)
