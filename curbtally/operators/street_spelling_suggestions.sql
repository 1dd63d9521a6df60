-- with: clean_violations, clean_segments, _listings
WITH words(word, short) AS (
  VALUES ('street', 'st'), ('avenue', 'av'), ('ave', 'av'), ('road', 'rd'), ('place', 'pl'),
         ('terrace', 'ter'), ('court', 'ct'), ('drive', 'dr'), ('boulevard', 'blvd'), ('lane', 'ln'),
         ('parkway', 'pkwy')
), keys AS (
  SELECT DISTINCT street, borocode FROM _listings
), squeezed AS (
  SELECT street, borocode, n_rows, trim(regexp_replace(street, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS sq, indexed
  FROM (
    SELECT v.street, v.borocode, count(*)::BIGINT AS n_rows, false AS indexed
    FROM clean_violations AS v
    WHERE v.street IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM keys AS k WHERE k.street = v.street AND k.borocode = v.borocode)
    GROUP BY v.street, v.borocode
    UNION ALL
    SELECT street, borocode, NULL, true FROM keys
  )
), loose AS (
  SELECT s.*, regexp_extract(sq, '^(.* )?([^ ]*)$', 1) || coalesce(w.short, regexp_extract(sq, '^(.* )?([^ ]*)$', 2)) AS lk
  FROM squeezed AS s LEFT JOIN words AS w ON w.word = regexp_extract(sq, '^(.* )?([^ ]*)$', 2)
), idx AS (
  SELECT lk, borocode, min(street) AS suggestion, count(*)::BIGINT AS n_candidates
  FROM loose WHERE indexed GROUP BY lk, borocode
)
SELECT u.street, u.borocode, u.n_rows, i.suggestion, coalesce(i.n_candidates, 0)::BIGINT AS n_candidates
FROM loose AS u LEFT JOIN idx AS i ON i.lk = u.lk AND i.borocode = u.borocode
WHERE NOT u.indexed
