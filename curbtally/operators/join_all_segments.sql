-- with: _dates_parsed
SELECT s.physical_id,
       count(*) FILTER (WHERE d.year = 2015)::BIGINT AS count_2015,
       count(*) FILTER (WHERE d.year = 2016)::BIGINT AS count_2016,
       count(*) FILTER (WHERE d.year = 2017)::BIGINT AS count_2017,
       count(*) FILTER (WHERE d.year = 2018)::BIGINT AS count_2018,
       count(*) FILTER (WHERE d.year = 2019)::BIGINT AS count_2019
FROM (SELECT DISTINCT TRY_CAST(physicalid AS BIGINT) AS physical_id FROM street_centerline
      WHERE regexp_full_match(physicalid, '[0-9]+')) AS s
LEFT JOIN _dates_parsed AS d ON d.physical_id = s.physical_id
WHERE s.physical_id IS NOT NULL
GROUP BY s.physical_id
