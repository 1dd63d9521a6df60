-- with: _violation_header, parse_csv_lines, _violation_line_fields, _centerline_fields
WITH vrows AS (
  SELECT NULL::VARCHAR AS summons_number, src_file, fields[5] AS issue_date, fields[22] AS violation_county,
         fields[24] AS house_number, fields[25] AS street_name
  FROM _violation_line_fields
), srows AS (
  SELECT row_number() OVER (ORDER BY src_file, line_no) AS src_line,
         fields[1] AS physicalid, fields[3] AS l_low_hn, fields[4] AS l_high_hn, fields[5] AS r_low_hn,
         fields[6] AS r_high_hn, fields[11] AS st_label, fields[14] AS borocode, fields[29] AS full_stree
  FROM _centerline_fields WHERE n_fields >= 30
), vparsed AS (
SELECT summons_number, src_file, issue_date, violation_county, house_number, street_name,
       CASE WHEN shaped AND yy > 0 AND mm BETWEEN 1 AND 12 AND dd BETWEEN 1 AND
                 CASE WHEN mm = 2 THEN CASE WHEN (yy % 4 = 0 AND yy % 100 <> 0) OR yy % 400 = 0 THEN 29 ELSE 28 END
                      WHEN mm IN (4, 6, 9, 11) THEN 30 ELSE 31 END
            THEN yy END::INTEGER AS year,
       CASE WHEN violation_county IN ('NEW Y', 'NEWY', 'NY', 'MH', 'MAN') THEN 1
            WHEN violation_county IN ('BRONX', 'BX') THEN 2
            WHEN violation_county IN ('KINGS', 'KING', 'K') THEN 3
            WHEN violation_county IN ('QUEEN', 'QU', 'Q') THEN 4
            WHEN violation_county = 'R' THEN 5 END::INTEGER AS borocode,
       CASE WHEN house_number IS NULL OR house_number = '' THEN 0::BIGINT
            WHEN regexp_full_match(hn_joined, '[+]?[0-9]+') THEN TRY_CAST(hn_joined AS BIGINT) END AS house_no,
       CASE WHEN regexp_full_match(house_number, '[0-9-]*[0-9][0-9-]*')
            THEN TRY_CAST(replace(house_number, '-', '') AS BIGINT) END AS house_no_strict,
       lower(street_name) AS street
FROM (
  SELECT *,
         coalesce(regexp_full_match(issue_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), false) AS shaped,
         TRY_CAST(split_part(issue_date, '/', 1) AS INTEGER) AS mm,
         TRY_CAST(split_part(issue_date, '/', 2) AS INTEGER) AS dd,
         TRY_CAST(split_part(issue_date, '/', 3) AS INTEGER) AS yy,
         regexp_replace(house_number, '[ \t\n\x0B\f\r-]', '', 'g') AS hn_joined
  FROM vrows
)
), sparsed AS (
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
  FROM srows
  WHERE regexp_full_match(physicalid, '[0-9]+')
)
WHERE physical_id IS NOT NULL
), segs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY physical_id ORDER BY src_line) AS rn FROM sparsed)
  WHERE rn = 1
), listings AS (
  SELECT st_label_key AS street, borocode, physical_id, l_low, l_high, r_low, r_high
  FROM segs WHERE borocode IS NOT NULL AND st_label_key IS NOT NULL
  UNION ALL
  SELECT full_stree_key, borocode, physical_id, l_low, l_high, r_low, r_high
  FROM segs WHERE borocode IS NOT NULL AND full_stree_key IS NOT NULL
), clean AS (
  SELECT year, borocode, house_no, street FROM vparsed WHERE year BETWEEN 2015 AND 2019 AND borocode IS NOT NULL
), w AS (
  SELECT a.street, a.borocode, a.house_no, min(l.physical_id) AS physical_id
  FROM (SELECT DISTINCT street, borocode, house_no FROM clean WHERE street IS NOT NULL AND house_no IS NOT NULL) AS a
  JOIN listings AS l ON a.street = l.street AND a.borocode = l.borocode
  WHERE (a.house_no % 2 = 0 AND a.house_no BETWEEN l.r_low AND l.r_high)
     OR (a.house_no % 2 = 1 AND a.house_no BETWEEN l.l_low AND l.l_high)
  GROUP BY ALL
), m AS (
  SELECT w.physical_id, c.year FROM clean AS c
  JOIN w ON c.street = w.street AND c.borocode = w.borocode AND c.house_no = w.house_no
  WHERE w.physical_id > 0
), _yearly_counts AS (
  SELECT s.physical_id,
         count(m.year) FILTER (WHERE m.year = 2015)::BIGINT AS count_2015,
         count(m.year) FILTER (WHERE m.year = 2016)::BIGINT AS count_2016,
         count(m.year) FILTER (WHERE m.year = 2017)::BIGINT AS count_2017,
         count(m.year) FILTER (WHERE m.year = 2018)::BIGINT AS count_2018,
         count(m.year) FILTER (WHERE m.year = 2019)::BIGINT AS count_2019
  FROM segs AS s LEFT JOIN m ON m.physical_id = s.physical_id
  GROUP BY s.physical_id
), _yearly_trend AS (
  -- include: _yearly_trend
)
SELECT * FROM _yearly_trend ORDER BY physical_id
