-- with: _violations_parsed
SELECT src_file,
       any_value(TRY_CAST(nullif(regexp_extract(src_file, 'fy([0-9]{4})', 1), '') AS INTEGER)) AS file_fiscal_year,
       count(*)::BIGINT AS n_rows,
       count(year)::BIGINT AS n_dated,
       count(*) FILTER (WHERE record_fy < file_fy)::BIGINT AS n_from_earlier_years,
       count(*) FILTER (WHERE record_fy > file_fy)::BIGINT AS n_from_later_years
FROM (
  SELECT src_file, year,
         CASE WHEN year IS NOT NULL THEN year + CASE WHEN mm >= 7 THEN 1 ELSE 0 END END AS record_fy,
         TRY_CAST(nullif(regexp_extract(src_file, 'fy([0-9]{4})', 1), '') AS INTEGER) AS file_fy
  FROM (SELECT *, TRY_CAST(split_part(issue_date, '/', 1) AS INTEGER) AS mm FROM _violations_parsed)
)
GROUP BY src_file
