SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY class_id, effective_date
    ORDER BY source_quarter DESC NULLS LAST, adsh DESC NULLS LAST, load_id DESC NULLS LAST) AS rn
  FROM stored_prospectus WHERE class_id IS NOT NULL AND effective_date IS NOT NULL)
WHERE rn = 1
