SELECT physical_id, src_line, physicalid, l_low_hn, l_high_hn, r_low_hn, r_high_hn, st_label, borocode, full_stree
FROM (
  SELECT *, row_number() OVER (PARTITION BY physical_id ORDER BY src_line) AS rn
  FROM (SELECT *, TRY_CAST(physicalid AS BIGINT) AS physical_id FROM street_centerline
        WHERE regexp_full_match(physicalid, '[0-9]+'))
  WHERE physical_id IS NOT NULL
)
WHERE rn = 1
