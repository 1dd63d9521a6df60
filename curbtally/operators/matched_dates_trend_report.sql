-- with: _dates_parsed
WITH _yearly_counts AS (
  SELECT physical_id,
         count(*) FILTER (WHERE year = 2015)::BIGINT AS count_2015,
         count(*) FILTER (WHERE year = 2016)::BIGINT AS count_2016,
         count(*) FILTER (WHERE year = 2017)::BIGINT AS count_2017,
         count(*) FILTER (WHERE year = 2018)::BIGINT AS count_2018,
         count(*) FILTER (WHERE year = 2019)::BIGINT AS count_2019
  FROM _dates_parsed WHERE year BETWEEN 2015 AND 2019 GROUP BY physical_id
), _yearly_trend AS (
  -- include: _yearly_trend
)
SELECT * FROM _yearly_trend ORDER BY physical_id
