-- with: _dates_parsed, count_by_segment_year
SELECT physical_id, k::INTEGER AS n_years,
       coalesce((k * sxy - sx * sy)::DOUBLE / nullif(k * sxx - sx * sx, 0)::DOUBLE, 0.0) AS ols_coef
FROM (
  SELECT physical_id, count(*)::BIGINT AS k, sum(year)::BIGINT AS sx, sum(n)::BIGINT AS sy,
         sum(year * n)::BIGINT AS sxy, sum(year * year)::BIGINT AS sxx
  FROM count_by_segment_year WHERE year BETWEEN 2015 AND 2019 AND n > 0 GROUP BY physical_id
)
