-- Slope over the non-zero years of five yearly counts, from exact integer sums.
SELECT physical_id, count_2015, count_2016, count_2017, count_2018, count_2019,
       coalesce((k * sxy - sx * sy)::DOUBLE / nullif(k * sxx - sx * sx, 0)::DOUBLE, 0.0) AS ols_coef
FROM (
  SELECT *,
    ((count_2015 > 0)::BIGINT + (count_2016 > 0)::BIGINT + (count_2017 > 0)::BIGINT
      + (count_2018 > 0)::BIGINT + (count_2019 > 0)::BIGINT) AS k,
    (2015 * (count_2015 > 0)::BIGINT + 2016 * (count_2016 > 0)::BIGINT + 2017 * (count_2017 > 0)::BIGINT
      + 2018 * (count_2018 > 0)::BIGINT + 2019 * (count_2019 > 0)::BIGINT) AS sx,
    (2015 * 2015 * (count_2015 > 0)::BIGINT + 2016 * 2016 * (count_2016 > 0)::BIGINT
      + 2017 * 2017 * (count_2017 > 0)::BIGINT + 2018 * 2018 * (count_2018 > 0)::BIGINT
      + 2019 * 2019 * (count_2019 > 0)::BIGINT) AS sxx,
    (count_2015 + count_2016 + count_2017 + count_2018 + count_2019) AS sy,
    (2015 * count_2015 + 2016 * count_2016 + 2017 * count_2017 + 2018 * count_2018 + 2019 * count_2019) AS sxy
  FROM _yearly_counts
)
