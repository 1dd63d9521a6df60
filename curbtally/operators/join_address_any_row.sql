-- with: _violations_parsed, _segments_parsed
WITH v AS (
  SELECT street, borocode, house_no_strict FROM _violations_parsed
  WHERE year BETWEEN 2015 AND 2019 AND borocode IS NOT NULL
), rows_listed AS (
  SELECT st_label_key AS street, borocode, src_line, physical_id, l_low, l_high, r_low, r_high
  FROM _segments_parsed WHERE borocode IS NOT NULL AND st_label_key IS NOT NULL
  UNION ALL
  SELECT full_stree_key, borocode, src_line, physical_id, l_low, l_high, r_low, r_high
  FROM _segments_parsed WHERE borocode IS NOT NULL AND full_stree_key IS NOT NULL
), a AS (
  SELECT street, borocode, house_no_strict, count(*)::BIGINT AS n_rows FROM v GROUP BY ALL
), w AS (
  SELECT a.street, a.borocode, a.house_no_strict, arg_min(r.physical_id, r.src_line) AS physical_id,
         min(r.src_line) AS src_line
  FROM a JOIN rows_listed AS r ON a.street = r.street AND a.borocode = r.borocode
  WHERE (a.house_no_strict % 2 = 0 AND a.house_no_strict BETWEEN r.r_low AND r.r_high)
     OR (a.house_no_strict % 2 = 1 AND a.house_no_strict BETWEEN r.l_low AND r.l_high)
  GROUP BY ALL
)
SELECT a.street, a.borocode, a.house_no_strict, w.src_line, w.physical_id, a.n_rows
FROM a LEFT JOIN w
  ON a.street = w.street AND a.borocode = w.borocode AND a.house_no_strict = w.house_no_strict
