-- with: clean_violations, clean_segments, _listings, _fits, join_address_range
-- Brute force: every unmatched number against every range of its street's side.
WITH a AS (
  SELECT street, borocode, house_no, n_rows FROM join_address_range
  WHERE physical_id IS NULL AND house_no > 0 AND (street, borocode) IN (SELECT (street, borocode) FROM _listings)
), ranges AS (
  SELECT street, borocode, physical_id, 0 AS parity, r_low AS low, r_high AS high FROM _listings
  UNION ALL SELECT street, borocode, physical_id, 1, l_low, l_high FROM _listings
), near AS (
  SELECT a.street, a.borocode, a.house_no, r.physical_id, greatest(r.low - a.house_no, a.house_no - r.high) AS distance
  FROM a JOIN ranges AS r ON a.street = r.street AND a.borocode = r.borocode AND a.house_no % 2 = r.parity
  WHERE r.low <= r.high AND NOT (r.low = 0 AND r.high = 0)
), best AS (
  SELECT street, borocode, house_no, min((distance, physical_id)) AS won FROM near GROUP BY ALL
)
SELECT a.street, a.borocode, a.house_no, won[2]::BIGINT AS nearest_id, won[1]::BIGINT AS distance, a.n_rows
FROM a LEFT JOIN best USING (street, borocode, house_no)
