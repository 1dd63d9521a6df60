-- with: clean_violations, clean_segments, _listings, _fits, assign_segment_ids
SELECT borocode, year, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE physical_id > 0)::BIGINT AS n_matched,
       (count(*) FILTER (WHERE physical_id > 0))::DOUBLE / count(*)::DOUBLE AS match_rate
FROM assign_segment_ids GROUP BY borocode, year
