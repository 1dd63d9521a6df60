-- with: clean_violations, clean_segments, _listings
SELECT street, borocode, count(*)::BIGINT AS n_rows
FROM clean_violations AS v
WHERE street IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM _listings AS l WHERE l.street = v.street AND l.borocode = v.borocode)
GROUP BY street, borocode
