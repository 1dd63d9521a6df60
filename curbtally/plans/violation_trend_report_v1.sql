-- with: _violations_parsed, _segments_parsed
WITH v AS (
  SELECT year, street, borocode, house_no_strict FROM _violations_parsed
  WHERE year BETWEEN 2015 AND 2019 AND borocode IS NOT NULL
), rows_listed AS (
  SELECT st_label_key AS street, borocode, src_line, physical_id, l_low, l_high, r_low, r_high
  FROM _segments_parsed WHERE borocode IS NOT NULL AND st_label_key IS NOT NULL
  UNION ALL
  SELECT full_stree_key, borocode, src_line, physical_id, l_low, l_high, r_low, r_high
  FROM _segments_parsed WHERE borocode IS NOT NULL AND full_stree_key IS NOT NULL
), w AS (
  SELECT a.street, a.borocode, a.house_no_strict, arg_min(r.physical_id, r.src_line) AS physical_id
  FROM (SELECT DISTINCT street, borocode, house_no_strict FROM v) AS a
  JOIN rows_listed AS r ON a.street = r.street AND a.borocode = r.borocode
  WHERE (a.house_no_strict % 2 = 0 AND a.house_no_strict BETWEEN r.r_low AND r.r_high)
     OR (a.house_no_strict % 2 = 1 AND a.house_no_strict BETWEEN r.l_low AND r.l_high)
  GROUP BY ALL
), m AS (
  SELECT w.physical_id, v.year FROM v JOIN w
    ON v.street = w.street AND v.borocode = w.borocode AND v.house_no_strict = w.house_no_strict
  WHERE w.physical_id > 0
), _yearly_counts AS (
  SELECT s.physical_id,
         count(m.year) FILTER (WHERE m.year = 2015)::BIGINT AS count_2015,
         count(m.year) FILTER (WHERE m.year = 2016)::BIGINT AS count_2016,
         count(m.year) FILTER (WHERE m.year = 2017)::BIGINT AS count_2017,
         count(m.year) FILTER (WHERE m.year = 2018)::BIGINT AS count_2018,
         count(m.year) FILTER (WHERE m.year = 2019)::BIGINT AS count_2019
  FROM (SELECT DISTINCT physical_id FROM _segments_parsed) AS s
  LEFT JOIN m ON m.physical_id = s.physical_id
  GROUP BY s.physical_id
), _yearly_trend AS (
  -- include: _yearly_trend
)
SELECT * FROM _yearly_trend ORDER BY physical_id
