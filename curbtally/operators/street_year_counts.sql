-- with: clean_violations, clean_segments, _listings, _fits, assign_segment_ids
SELECT s.st_label_key, s.borocode, m.year, count(*)::BIGINT AS n
FROM assign_segment_ids AS m JOIN clean_segments AS s ON s.physical_id = m.physical_id
WHERE m.physical_id > 0
GROUP BY ALL
