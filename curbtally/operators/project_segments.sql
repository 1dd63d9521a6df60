SELECT src_line, physicalid, l_low_hn, l_high_hn, r_low_hn, r_high_hn, st_label, borocode, full_stree
FROM street_centerline
