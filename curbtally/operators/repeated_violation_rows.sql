SELECT summons_number, count(*)::BIGINT AS n_rows,
       count(DISTINCT pv)::BIGINT AS n_distinct,
       count(DISTINCT src_file)::BIGINT AS n_files
FROM parking_violations AS pv
GROUP BY summons_number
HAVING count(*) > 1
