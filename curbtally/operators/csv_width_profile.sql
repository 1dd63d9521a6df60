SELECT source, n_fields, count(*)::BIGINT AS n_lines
FROM (
  SELECT 'violations' AS source, line FROM violation_csv_lines
  UNION ALL
  SELECT 'centerline', line FROM centerline_csv_lines
), LATERAL (
  SELECT CASE WHEN line = '' THEN 0
              ELSE len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1)) END::INTEGER AS n_fields
)
GROUP BY ALL
