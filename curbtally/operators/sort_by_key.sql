-- with: _dates_parsed, count_by_segment_year
SELECT physical_id, year, n FROM count_by_segment_year ORDER BY physical_id, year
