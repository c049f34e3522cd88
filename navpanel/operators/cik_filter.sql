WITH index_rows AS (
  SELECT cik, filing_type, CASE WHEN regexp_matches(filing_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS filing_date, txt_endpoint,
         CASE WHEN regexp_matches(source_file, '(^|/)([0-9]{4})-QTR([1-4])\.tsv$') THEN last_day(make_date(CAST(regexp_extract(source_file, '([0-9]{4})-QTR([1-4])\.tsv$', 1) AS INTEGER), CAST(regexp_extract(source_file, '([0-9]{4})-QTR([1-4])\.tsv$', 2) AS INTEGER) * 3, 1)) END AS source_quarter
  FROM filing_index
),
watched AS (SELECT DISTINCT regexp_replace(cik, '^0+', '') AS cik FROM watch_ciks
)
SELECT * FROM index_rows WHERE regexp_replace(cik, '^0+', '') IN (SELECT cik FROM watched)
