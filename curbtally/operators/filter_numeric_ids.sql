SELECT src_line, physicalid, TRY_CAST(physicalid AS BIGINT) AS physical_id
FROM street_centerline
WHERE regexp_full_match(physicalid, '[0-9]+') AND TRY_CAST(physicalid AS BIGINT) IS NOT NULL
