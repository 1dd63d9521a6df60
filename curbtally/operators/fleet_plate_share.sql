-- with: _violations_parsed, clean_segments, _listings
WITH fleet AS (
  SELECT plate_id FROM parking_violations WHERE plate_id IS NOT NULL GROUP BY plate_id HAVING count(*) >= 20
), f AS (
  SELECT a.street, a.borocode, a.house_no, min(l.physical_id) AS physical_id
  FROM (SELECT DISTINCT street, borocode, house_no FROM _violations_parsed
        WHERE street IS NOT NULL AND house_no IS NOT NULL AND borocode IS NOT NULL) AS a
  JOIN _listings AS l ON a.street = l.street AND a.borocode = l.borocode
  WHERE (a.house_no % 2 = 0 AND a.house_no BETWEEN l.r_low AND l.r_high)
     OR (a.house_no % 2 = 1 AND a.house_no BETWEEN l.l_low AND l.l_high)
  GROUP BY ALL
), counted AS (
  SELECT v.plate_id, f.physical_id
  FROM _violations_parsed AS v
  JOIN f ON v.street = f.street AND v.borocode = f.borocode AND v.house_no = f.house_no
  WHERE v.year BETWEEN 2015 AND 2019 AND f.physical_id > 0
)
SELECT physical_id, count(*)::BIGINT AS n_counted,
       count(*) FILTER (WHERE plate_id IN (SELECT plate_id FROM fleet))::BIGINT AS n_fleet,
       (count(*) FILTER (WHERE plate_id IN (SELECT plate_id FROM fleet)))::DOUBLE / count(*)::DOUBLE AS fleet_share
FROM counted GROUP BY physical_id
