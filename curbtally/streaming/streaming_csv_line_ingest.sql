-- with: _violation_header, parse_csv_lines, _violation_line_fields
SELECT src_file, line_no,
       fields[1] AS summons_number,
       fields[2] AS plate_id,
       fields[3] AS registration_state,
       fields[4] AS plate_type,
       fields[5] AS issue_date,
       fields[6] AS violation_code,
       fields[7] AS vehicle_body_type,
       fields[8] AS vehicle_make,
       fields[9] AS issuing_agency,
       fields[10] AS street_code1,
       fields[11] AS street_code2,
       fields[12] AS street_code3,
       fields[13] AS vehicle_expiration_date,
       fields[14] AS violation_location,
       fields[15] AS violation_precinct,
       fields[16] AS issuer_precinct,
       fields[17] AS issuer_code,
       fields[18] AS issuer_command,
       fields[19] AS issuer_squad,
       fields[20] AS violation_time,
       fields[21] AS time_first_observed,
       fields[22] AS violation_county,
       fields[23] AS violation_in_front_of_or_opposite,
       fields[24] AS house_number,
       fields[25] AS street_name,
       fields[26] AS intersecting_street,
       fields[27] AS date_first_observed,
       fields[28] AS law_section,
       fields[29] AS sub_division,
       fields[30] AS violation_legal_code,
       fields[31] AS days_parking_in_effect,
       fields[32] AS from_hours_in_effect,
       fields[33] AS to_hours_in_effect,
       fields[34] AS vehicle_color,
       fields[35] AS unregistered_vehicle,
       fields[36] AS vehicle_year,
       fields[37] AS meter_number,
       fields[38] AS feet_from_curb,
       fields[39] AS violation_post_code,
       fields[40] AS violation_description,
       fields[41] AS no_standing_or_stopping_violation,
       fields[42] AS hydrant_violation,
       fields[43] AS double_parking_violation
FROM _violation_line_fields
