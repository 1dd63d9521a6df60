-- with: clean_violations, clean_segments, _listings, _fits
SELECT f.street, f.borocode, f.house_no, count(*)::BIGINT AS n_fits,
       list_sort(list(f.physical_id)) AS physical_ids, min(f.physical_id) AS chosen_id,
       any_value(a.n_rows) AS n_rows
FROM _fits AS f
JOIN (SELECT street, borocode, house_no, count(*)::BIGINT AS n_rows FROM clean_violations GROUP BY ALL) AS a
  ON a.street = f.street AND a.borocode = f.borocode AND a.house_no = f.house_no
GROUP BY f.street, f.borocode, f.house_no
HAVING count(*) >= 2
