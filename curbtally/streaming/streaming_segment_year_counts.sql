-- with: clean_violations, clean_segments, _listings, _fits, assign_segment_ids
SELECT physical_id, year, count(*)::BIGINT AS n FROM assign_segment_ids WHERE physical_id > 0 GROUP BY ALL
