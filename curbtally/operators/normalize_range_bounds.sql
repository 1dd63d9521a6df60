SELECT bound_text,
       CASE WHEN bound_text = '' THEN 0::BIGINT
            WHEN regexp_full_match(regexp_replace(bound_text, '-0?', '', 'g'), '[+]?[0-9]+')
            THEN TRY_CAST(regexp_replace(bound_text, '-0?', '', 'g') AS BIGINT) END AS bound
FROM (
  SELECT l_low_hn AS bound_text FROM street_centerline UNION
  SELECT l_high_hn FROM street_centerline UNION
  SELECT r_low_hn FROM street_centerline UNION
  SELECT r_high_hn FROM street_centerline
)
WHERE bound_text IS NOT NULL
