-- with: _violations_parsed, clean_segments, _listings
WITH v AS (
  SELECT row_number() OVER () AS n, * FROM _violations_parsed WHERE year BETWEEN 2015 AND 2019 AND borocode IS NOT NULL
), won AS (
  SELECT v.n, min(l.physical_id) AS physical_id
  FROM v JOIN _listings AS l ON v.street = l.street AND v.borocode = l.borocode
  WHERE (v.house_no % 2 = 0 AND v.house_no BETWEEN l.r_low AND l.r_high)
     OR (v.house_no % 2 = 1 AND v.house_no BETWEEN l.l_low AND l.l_high)
  GROUP BY ALL
)
SELECT physical_id, isodow(strptime(issue_date, '%m/%d/%Y'))::INTEGER AS weekday,
       CASE WHEN regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]')
            THEN left(violation_time, 2)::INTEGER % 12 + CASE WHEN right(violation_time, 1) = 'P' THEN 12 ELSE 0 END END::INTEGER AS hour,
       count(*)::BIGINT AS n
FROM v JOIN won USING (n) WHERE physical_id > 0 GROUP BY ALL
