WITH index_rows AS (
  SELECT cik, filing_type, CASE WHEN regexp_matches(filing_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS filing_date, txt_endpoint,
         CASE WHEN regexp_matches(source_file, '(^|/)([0-9]{4})-QTR([1-4])\.tsv$') THEN last_day(make_date(CAST(regexp_extract(source_file, '([0-9]{4})-QTR([1-4])\.tsv$', 1) AS INTEGER), CAST(regexp_extract(source_file, '([0-9]{4})-QTR([1-4])\.tsv$', 2) AS INTEGER) * 3, 1)) END AS source_quarter
  FROM filing_index
),
nport AS (
  SELECT txt_endpoint,
         CASE WHEN regexp_matches(content, '(?i)<netassets(\s[^>]*)?>') THEN (
           SELECT CASE WHEN regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(t AS DOUBLE))
                       THEN TRY_CAST(t AS DOUBLE) END
           FROM (SELECT regexp_replace(regexp_extract(content, '(?i)<netassets(\s[^>]*)?>([^<]*)', 2),
                                       '^\s+|\s+$', '', 'g') AS t)) END AS net_assets
  FROM filings
)

SELECT DISTINCT l.txt_endpoint, l.filing_type, p.net_assets
FROM index_rows l JOIN nport p USING (txt_endpoint)
WHERE l.filing_type IN ('NPORT-P', 'NPORT-P/A')
