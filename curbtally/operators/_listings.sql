-- with: clean_segments
SELECT st_label_key AS street, borocode, physical_id, l_low, l_high, r_low, r_high
FROM clean_segments WHERE borocode IS NOT NULL AND st_label_key IS NOT NULL
UNION ALL
SELECT full_stree_key, borocode, physical_id, l_low, l_high, r_low, r_high
FROM clean_segments WHERE borocode IS NOT NULL AND full_stree_key IS NOT NULL
