-- with: clean_segments, _listings
SELECT street, borocode, count(*)::BIGINT AS n_entries, list_sort(list(physical_id)) AS physical_ids
FROM _listings GROUP BY street, borocode
