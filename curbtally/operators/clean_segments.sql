-- with: _segments_parsed
SELECT physical_id, src_line, l_low, l_high, r_low, r_high, borocode, st_label_key, full_stree_key
FROM (SELECT *, row_number() OVER (PARTITION BY physical_id ORDER BY src_line) AS rn FROM _segments_parsed)
WHERE rn = 1
