-- with: _violation_header
SELECT src_file, line_no, line FROM violation_csv_lines
WHERE line IS DISTINCT FROM (SELECT header FROM _violation_header)
