-- with: _violation_header, parse_csv_lines, _violation_line_fields
SELECT src_file, line_no, fields[5] AS issue_date, fields[22] AS violation_county,
       fields[24] AS house_number, fields[25] AS street_name
FROM _violation_line_fields
