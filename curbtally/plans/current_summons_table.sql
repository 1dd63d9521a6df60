-- with: _violation_header, parse_csv_lines, _violation_line_fields
WITH rows AS (
  SELECT src_file, line_no, TRY_CAST(fields[1] AS BIGINT) AS summons_number, fields[5] AS date, fields[22] AS county,
         fields[2] AS plate_id, fields[6] AS violation_code, fields[24] AS house_number, fields[25] AS street_name
  FROM _violation_line_fields WHERE regexp_full_match(fields[1], '[0-9]+')
), valid AS (
  SELECT *, TRY_CAST(split_part(date, '/', 3) || '-' || lpad(split_part(date, '/', 1), 2, '0') || '-' || lpad(split_part(date, '/', 2), 2, '0') AS DATE) AS issue_date
  FROM rows
  WHERE summons_number IS NOT NULL AND regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND date NOT LIKE '%/0000'
)
SELECT summons_number, issue_date, year(issue_date)::INTEGER AS issue_year,
       CASE WHEN county IN ('NEW Y', 'NEWY', 'NY', 'MH', 'MAN') THEN 1 WHEN county IN ('BRONX', 'BX') THEN 2
            WHEN county IN ('KINGS', 'KING', 'K') THEN 3 WHEN county IN ('QUEEN', 'QU', 'Q') THEN 4
            WHEN county = 'R' THEN 5 END::INTEGER AS borocode,
       plate_id, violation_code, house_number, street_name, src_file, line_no, n_records
FROM (SELECT *, count(*) OVER (PARTITION BY summons_number)::BIGINT AS n_records,
             row_number() OVER (PARTITION BY summons_number ORDER BY src_file DESC, line_no DESC) AS newest
      FROM valid WHERE issue_date IS NOT NULL)
WHERE newest = 1
