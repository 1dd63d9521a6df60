-- with: clean_segments, _listings
SELECT (SELECT count(*) FROM (SELECT DISTINCT street, borocode FROM _listings))::BIGINT AS n_keys,
       (SELECT count(*) FROM _listings)::BIGINT AS n_entries,
       (SELECT count(*) FROM clean_segments)::BIGINT AS n_segments
