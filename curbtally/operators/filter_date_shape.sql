SELECT summons_number, src_file, issue_date FROM parking_violations WHERE contains(issue_date, '/')
