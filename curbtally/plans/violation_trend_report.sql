-- with: clean_violations, clean_segments, _listings, _fits, assign_segment_ids
WITH _yearly_counts AS (
  SELECT s.physical_id,
         count(m.year) FILTER (WHERE m.year = 2015)::BIGINT AS count_2015,
         count(m.year) FILTER (WHERE m.year = 2016)::BIGINT AS count_2016,
         count(m.year) FILTER (WHERE m.year = 2017)::BIGINT AS count_2017,
         count(m.year) FILTER (WHERE m.year = 2018)::BIGINT AS count_2018,
         count(m.year) FILTER (WHERE m.year = 2019)::BIGINT AS count_2019
  FROM clean_segments AS s
  LEFT JOIN (SELECT physical_id, year FROM assign_segment_ids WHERE physical_id > 0) AS m
    ON m.physical_id = s.physical_id
  GROUP BY s.physical_id
), _yearly_trend AS (
  -- include: _yearly_trend
)
SELECT * FROM _yearly_trend ORDER BY physical_id
