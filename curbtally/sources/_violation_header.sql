SELECT arg_min(line, src_file) AS header FROM violation_csv_lines WHERE line_no = 1
