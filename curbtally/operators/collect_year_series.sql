-- with: _dates_parsed, count_by_segment_year
SELECT physical_id, list({'year': year, 'n': n} ORDER BY year) AS series
FROM count_by_segment_year GROUP BY physical_id
