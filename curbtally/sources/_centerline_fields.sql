SELECT src_file, line_no, len(fields)::INTEGER AS n_fields, fields
FROM (
  SELECT src_file, line_no,
         list_transform(
           CASE WHEN line = '' THEN []::VARCHAR[]
                ELSE regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1) END,
           lambda x: CASE WHEN regexp_full_match(x, '"((?:[^"]|"")*)"(.*)')
                          THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"(.*)$', 1), '""', '"')
                               || regexp_extract(x, '^"((?:[^"]|"")*)"(.*)$', 2)
                          ELSE x END) AS fields
  FROM centerline_csv_lines
  WHERE line IS DISTINCT FROM (SELECT arg_min(line, src_file) FROM centerline_csv_lines WHERE line_no = 1)
)
