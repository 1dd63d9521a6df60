-- with: clean_violations, clean_segments, _listings, _fits
SELECT a.street, a.borocode, a.house_no, f.physical_id, coalesce(f.n_fits, 0)::BIGINT AS n_fits, a.n_rows
FROM (SELECT street, borocode, house_no, count(*)::BIGINT AS n_rows FROM clean_violations GROUP BY ALL) AS a
LEFT JOIN (SELECT street, borocode, house_no, min(physical_id) AS physical_id, count(*)::BIGINT AS n_fits
           FROM _fits GROUP BY ALL) AS f
  ON a.street = f.street AND a.borocode = f.borocode AND a.house_no = f.house_no
