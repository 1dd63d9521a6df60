-- with: _violations_parsed, clean_segments, _listings
WITH v AS (
  SELECT row_number() OVER () AS n, violation_county, house_no, street FROM _violations_parsed
  WHERE year BETWEEN 2015 AND 2019 AND borocode IS NULL
), fits AS (
  SELECT v.n, l.borocode, min(l.physical_id) AS physical_id
  FROM v JOIN _listings AS l ON v.street = l.street
  WHERE (v.house_no % 2 = 0 AND v.house_no BETWEEN l.r_low AND l.r_high)
     OR (v.house_no % 2 = 1 AND v.house_no BETWEEN l.l_low AND l.l_high)
  GROUP BY ALL
), counted AS (
  SELECT violation_county, count(DISTINCT v.n)::BIGINT AS n_rows,
         count(*) FILTER (borocode = 1 AND physical_id > 0)::BIGINT AS fits_1,
         count(*) FILTER (borocode = 2 AND physical_id > 0)::BIGINT AS fits_2,
         count(*) FILTER (borocode = 3 AND physical_id > 0)::BIGINT AS fits_3,
         count(*) FILTER (borocode = 4 AND physical_id > 0)::BIGINT AS fits_4,
         count(*) FILTER (borocode = 5 AND physical_id > 0)::BIGINT AS fits_5
  FROM v LEFT JOIN fits ON v.n = fits.n GROUP BY violation_county
)
SELECT *, CASE greatest(fits_1, fits_2, fits_3, fits_4, fits_5)
            WHEN 0 THEN NULL WHEN fits_1 THEN 1 WHEN fits_2 THEN 2 WHEN fits_3 THEN 3 WHEN fits_4 THEN 4 ELSE 5
          END::INTEGER AS suggested_borocode
FROM counted
