SELECT src_file, line_no, n_fields
FROM (
  SELECT src_file, line_no,
         CASE WHEN line = '' THEN 0
              ELSE len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1)) END::INTEGER AS n_fields
  FROM violation_csv_lines
)
WHERE n_fields >= 25
