-- with: clean_violations, clean_segments, _listings, _fits, assign_segment_ids
SELECT summons_number, src_file, year, physical_id FROM assign_segment_ids WHERE physical_id > 0
