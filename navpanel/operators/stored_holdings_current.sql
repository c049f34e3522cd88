SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, period_end_date
    ORDER BY source_quarter DESC NULLS LAST, filing_date DESC NULLS LAST, filing_type DESC NULLS LAST,
             adsh DESC NULLS LAST, load_id DESC NULLS LAST, net_assets DESC NULLS LAST) AS rn
  FROM stored_holdings WHERE series_id IS NOT NULL AND period_end_date IS NOT NULL)
WHERE rn = 1
