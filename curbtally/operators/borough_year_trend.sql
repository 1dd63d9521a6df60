-- with: clean_violations, clean_segments, _listings, _fits, assign_segment_ids
WITH _yearly_counts AS (
  SELECT borocode AS physical_id,
         count(*) FILTER (WHERE year = 2015)::BIGINT AS count_2015,
         count(*) FILTER (WHERE year = 2016)::BIGINT AS count_2016,
         count(*) FILTER (WHERE year = 2017)::BIGINT AS count_2017,
         count(*) FILTER (WHERE year = 2018)::BIGINT AS count_2018,
         count(*) FILTER (WHERE year = 2019)::BIGINT AS count_2019
  FROM assign_segment_ids WHERE physical_id > 0 GROUP BY borocode
), _yearly_trend AS (
  -- include: _yearly_trend
)
SELECT physical_id AS borocode, count_2015, count_2016, count_2017, count_2018, count_2019, ols_coef
FROM _yearly_trend
