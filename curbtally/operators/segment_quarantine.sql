SELECT src_line, physicalid,
       CASE WHEN physical_id IS NULL THEN 'bad_id' ELSE 'duplicate_id' END AS reason
FROM (
  SELECT *, row_number() OVER (PARTITION BY physical_id ORDER BY src_line) AS rn
  FROM (SELECT *, CASE WHEN regexp_full_match(physicalid, '[0-9]+') THEN TRY_CAST(physicalid AS BIGINT) END
                  AS physical_id FROM street_centerline)
)
WHERE physical_id IS NULL OR rn > 1
