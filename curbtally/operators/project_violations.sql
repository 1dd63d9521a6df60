SELECT issue_date, violation_county, house_number, street_name, src_file FROM parking_violations
