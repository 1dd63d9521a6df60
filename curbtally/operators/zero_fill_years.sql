-- with: _dates_parsed, count_by_segment_year
SELECT physical_id,
       coalesce(sum(n) FILTER (WHERE year = 2015), 0)::BIGINT AS count_2015,
       coalesce(sum(n) FILTER (WHERE year = 2016), 0)::BIGINT AS count_2016,
       coalesce(sum(n) FILTER (WHERE year = 2017), 0)::BIGINT AS count_2017,
       coalesce(sum(n) FILTER (WHERE year = 2018), 0)::BIGINT AS count_2018,
       coalesce(sum(n) FILTER (WHERE year = 2019), 0)::BIGINT AS count_2019
FROM count_by_segment_year GROUP BY physical_id
