-- with: _violations_parsed
-- Brute force: every violation against the one before it.
WITH timed AS (
  SELECT plate_id, nullif(street, '') AS street,
         strptime(issue_date, '%m/%d/%Y') + to_minutes(
           (left(violation_time, 2)::INTEGER % 12 + CASE WHEN right(violation_time, 1) = 'P' THEN 12 ELSE 0 END) * 60
           + substr(violation_time, 3, 2)::INTEGER) AS moment
  FROM _violations_parsed
  WHERE year IS NOT NULL AND plate_id <> '' AND regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]')
), marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY plate_id ORDER BY moment) > INTERVAL 24 HOURS, true)::INTEGER AS new FROM timed
), numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY plate_id ORDER BY moment ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT plate_id, min(moment) AS started, max(moment) AS ended, count(*)::BIGINT AS n_rows, count(DISTINCT street)::BIGINT AS n_streets
FROM numbered GROUP BY plate_id, session
