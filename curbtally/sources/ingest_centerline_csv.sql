-- with: _centerline_fields
SELECT src_file, line_no, fields[1] AS physicalid, fields[3] AS l_low_hn, fields[4] AS l_high_hn,
       fields[5] AS r_low_hn, fields[6] AS r_high_hn, fields[11] AS st_label, fields[14] AS borocode,
       fields[29] AS full_stree
FROM _centerline_fields WHERE n_fields >= 30
