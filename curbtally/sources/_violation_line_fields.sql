-- with: _violation_header, parse_csv_lines
SELECT * FROM parse_csv_lines WHERE n_fields >= 25
