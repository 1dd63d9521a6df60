-- Matched dates with their calendar year (NULL when not a real month/day/year date).
SELECT physical_id,
       CASE WHEN shaped AND yy > 0 AND mm BETWEEN 1 AND 12 AND dd BETWEEN 1 AND
                 CASE WHEN mm = 2 THEN CASE WHEN (yy % 4 = 0 AND yy % 100 <> 0) OR yy % 400 = 0 THEN 29 ELSE 28 END
                      WHEN mm IN (4, 6, 9, 11) THEN 30 ELSE 31 END
            THEN yy END::INTEGER AS year
FROM (
  SELECT *,
         coalesce(regexp_full_match(issue_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), false) AS shaped,
         TRY_CAST(split_part(issue_date, '/', 1) AS INTEGER) AS mm,
         TRY_CAST(split_part(issue_date, '/', 2) AS INTEGER) AS dd,
         TRY_CAST(split_part(issue_date, '/', 3) AS INTEGER) AS yy
  FROM segment_issue_dates
)
