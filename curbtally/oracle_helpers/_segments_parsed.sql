-- Segment rows with a numeric id, parsed bounds, borough and street keys.
SELECT src_line, physicalid, physical_id, l_low_hn, l_high_hn, r_low_hn, r_high_hn, st_label, borocode AS borocode_text,
       full_stree,
       CASE WHEN l_low_hn IS NULL OR l_low_hn = '' THEN 0::BIGINT
            WHEN regexp_full_match(regexp_replace(l_low_hn, '-0?', '', 'g'), '[+]?[0-9]+')
            THEN TRY_CAST(regexp_replace(l_low_hn, '-0?', '', 'g') AS BIGINT) END AS l_low,
       CASE WHEN l_high_hn IS NULL OR l_high_hn = '' THEN 0::BIGINT
            WHEN regexp_full_match(regexp_replace(l_high_hn, '-0?', '', 'g'), '[+]?[0-9]+')
            THEN TRY_CAST(regexp_replace(l_high_hn, '-0?', '', 'g') AS BIGINT) END AS l_high,
       CASE WHEN r_low_hn IS NULL OR r_low_hn = '' THEN 0::BIGINT
            WHEN regexp_full_match(regexp_replace(r_low_hn, '-0?', '', 'g'), '[+]?[0-9]+')
            THEN TRY_CAST(regexp_replace(r_low_hn, '-0?', '', 'g') AS BIGINT) END AS r_low,
       CASE WHEN r_high_hn IS NULL OR r_high_hn = '' THEN 0::BIGINT
            WHEN regexp_full_match(regexp_replace(r_high_hn, '-0?', '', 'g'), '[+]?[0-9]+')
            THEN TRY_CAST(regexp_replace(r_high_hn, '-0?', '', 'g') AS BIGINT) END AS r_high,
       CASE WHEN regexp_full_match(borocode, '[0-9]+') THEN TRY_CAST(borocode AS INTEGER) END AS borocode,
       lower(st_label) AS st_label_key,
       lower(full_stree) AS full_stree_key
FROM (
  SELECT *, TRY_CAST(physicalid AS BIGINT) AS physical_id
  FROM street_centerline
  WHERE regexp_full_match(physicalid, '[0-9]+')
)
WHERE physical_id IS NOT NULL
