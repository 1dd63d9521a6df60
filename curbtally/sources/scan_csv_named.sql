WITH f AS (
  SELECT src_file, line_no, line,
         list_transform(
           CASE WHEN line = '' THEN []::VARCHAR[]
                ELSE regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1) END,
           lambda x: CASE WHEN regexp_full_match(x, '"((?:[^"]|"")*)"(.*)')
                          THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"(.*)$', 1), '""', '"')
                               || regexp_extract(x, '^"((?:[^"]|"")*)"(.*)$', 2)
                          ELSE x END) AS fields
  FROM centerline_csv_lines
  WHERE src_file = (SELECT min(src_file) FROM centerline_csv_lines)
), h AS (
  SELECT fields AS names FROM f WHERE line_no = 1
)
SELECT line_no,
       fields[list_position((SELECT names FROM h), 'PHYSICALID')] AS physicalid,
       fields[list_position((SELECT names FROM h), 'L_LOW_HN')] AS l_low_hn,
       fields[list_position((SELECT names FROM h), 'L_HIGH_HN')] AS l_high_hn,
       fields[list_position((SELECT names FROM h), 'R_LOW_HN')] AS r_low_hn,
       fields[list_position((SELECT names FROM h), 'R_HIGH_HN')] AS r_high_hn,
       fields[list_position((SELECT names FROM h), 'ST_LABEL')] AS st_label,
       fields[list_position((SELECT names FROM h), 'BOROCODE')] AS borocode,
       fields[list_position((SELECT names FROM h), 'FULL_STREE')] AS full_stree
FROM f WHERE line_no > 1 AND line <> ''
