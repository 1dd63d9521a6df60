SELECT physical_id, count(*)::BIGINT AS n_rows,
       count(DISTINCT [l_low_hn, l_high_hn, r_low_hn, r_high_hn, st_label, borocode, full_stree])::BIGINT AS n_variants,
       min(src_line) AS kept_src_line
FROM (SELECT *, TRY_CAST(physicalid AS BIGINT) AS physical_id FROM street_centerline
      WHERE regexp_full_match(physicalid, '[0-9]+'))
WHERE physical_id IS NOT NULL
GROUP BY physical_id
HAVING count(*) > 1
