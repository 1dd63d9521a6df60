-- same as: violation_trend_report
-- then:
, counts AS (
  SELECT physical_id, unnest([2015, 2016, 2017, 2018, 2019]) AS year,
         unnest([count_2015, count_2016, count_2017, count_2018, count_2019]) AS n
  FROM report
), fitted AS (
  SELECT t.physical_id, t.year AS target_year, t.n AS actual,
         round((avg(c.n) + regr_slope(c.n, c.year) * (any_value(t.year) - avg(c.year))), 6) AS forecast
  FROM counts AS t JOIN counts AS c ON t.physical_id = c.physical_id AND c.year < t.year AND c.n > 0
  WHERE t.year >= 2017 GROUP BY ALL HAVING count(*) >= 2
)
SELECT f.physical_id, target_year::INTEGER AS target_year, forecast, actual, l.n AS last_count,
       abs(forecast - actual) AS trend_error, abs(l.n - actual) AS last_error
FROM fitted AS f JOIN counts AS l ON l.physical_id = f.physical_id AND l.year = f.target_year - 1
