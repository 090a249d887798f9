-- Captures no parser can use, with the first reason that applies.
SELECT capture_id, kind, reason FROM (
  SELECT capture_id, kind,
         CASE WHEN body IS NULL THEN 'null_body'
              WHEN kind IS NULL OR kind NOT IN ('catalog', 'satellite', 'dx', 'livespots') THEN 'unknown_kind'
              WHEN kind IN ('satellite', 'dx') AND coalesce(trim(subject, ' '), '') = '' THEN 'no_subject'
         END AS reason
  FROM captures)
WHERE reason IS NOT NULL
