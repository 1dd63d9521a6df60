-- with: _segments_parsed
SELECT src_line, physical_id, borocode, st_label_key, full_stree_key FROM _segments_parsed
