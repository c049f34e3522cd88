WITH index_rows AS (
  SELECT cik, filing_type, CASE WHEN regexp_matches(filing_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS filing_date, txt_endpoint,
         CASE WHEN regexp_matches(source_file, '(^|/)([0-9]{4})-QTR([1-4])\.tsv$') THEN last_day(make_date(CAST(regexp_extract(source_file, '([0-9]{4})-QTR([1-4])\.tsv$', 1) AS INTEGER), CAST(regexp_extract(source_file, '([0-9]{4})-QTR([1-4])\.tsv$', 2) AS INTEGER) * 3, 1)) END AS source_quarter
  FROM filing_index
),
watched AS (SELECT DISTINCT regexp_replace(cik, '^0+', '') AS cik FROM watch_ciks
),
selected AS (
  SELECT * FROM index_rows
  WHERE filing_type IN ('N-Q', 'N-Q/A', 'NPORT-P', 'NPORT-P/A') AND regexp_replace(cik, '^0+', '') IN (SELECT cik FROM watched)
),
headers AS (
  SELECT txt_endpoint,
         CASE WHEN regexp_matches(h, '(?s)ACCESSION NUMBER:.*?CONFORMED')
              THEN regexp_replace(regexp_extract(h, '(?s)ACCESSION NUMBER:(.*?)CONFORMED', 1), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS adsh,
         CASE WHEN strpos(h, 'FILED AS OF DATE:') > 0 THEN CAST(try_strptime(nullif(regexp_extract(
              substr(h, strpos(h, 'FILED AS OF DATE:') + 17, 256), '^\s*([0-9]{8})', 1), ''), '%Y%m%d') AS DATE) END AS filing_date,
         CASE WHEN strpos(h, 'PERIOD OF REPORT:') > 0 THEN CAST(try_strptime(nullif(regexp_extract(
              substr(h, strpos(h, 'PERIOD OF REPORT:') + 17, 256), '^\s*([0-9]{8})', 1), ''), '%Y%m%d') AS DATE) END AS period_end_date
  FROM (SELECT txt_endpoint, CASE WHEN strpos(content, '<ACCEPTANCE-DATETIME>') > 0
                                  THEN substr(content, strpos(content, '<ACCEPTANCE-DATETIME>') + 21) END AS h
        FROM filings)
),
series_pieces AS (
  SELECT txt_endpoint, unnest(p) AS piece, generate_subscripts(p, 1) AS k
  FROM (SELECT txt_endpoint, list_slice(string_split_regex(content, '(?i)<series-id>'), 2, len(string_split_regex(content, '(?i)<series-id>'))) AS p FROM filings)
),
series_named AS (
  SELECT txt_endpoint, series_id, series_name FROM (
    SELECT txt_endpoint, series_id, series_name,
           row_number() OVER (PARTITION BY txt_endpoint, series_id ORDER BY k) AS rn
    FROM (SELECT txt_endpoint, k, substr(piece, 1, 10) AS series_id, length(piece) >= 10 AS ok,
                 first(nm IGNORE NULLS) OVER (PARTITION BY txt_endpoint ORDER BY k
                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS series_name
          FROM (SELECT *, CASE WHEN regexp_matches(piece, '(?i)<series-name>') THEN regexp_replace(
                        regexp_extract(piece, '(?i)<series-name>([^<\r\n]*)', 1), '^\s+|\s+$', '', 'g') END AS nm
                FROM series_pieces))
    WHERE ok)
  WHERE rn = 1
),
nport AS (
  SELECT txt_endpoint,
         CASE WHEN regexp_matches(content, '(?i)<netassets(\s[^>]*)?>') THEN (
           SELECT CASE WHEN regexp_matches(t, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(t AS DOUBLE))
                       THEN TRY_CAST(t AS DOUBLE) END
           FROM (SELECT regexp_replace(regexp_extract(content, '(?i)<netassets(\s[^>]*)?>([^<]*)', 2),
                                       '^\s+|\s+$', '', 'g') AS t)) END AS net_assets
  FROM filings
),
watched_decl AS (
  SELECT * FROM series_named WHERE series_id IN (SELECT series_id FROM watch_series)
),
candidates AS (
  SELECT c.txt_endpoint, c.filing_type,
         CASE WHEN h.adsh IS NULL OR h.adsh = '' THEN 'no_accession'
              WHEN h.filing_date IS NULL THEN 'no_filing_date'
              WHEN h.period_end_date IS NULL THEN 'no_period'
              WHEN c.filing_type IN ('N-Q', 'N-Q/A') AND EXISTS (
                   SELECT 1 FROM watched_decl w WHERE w.txt_endpoint = c.txt_endpoint
                     AND (w.series_name IS NULL OR w.series_name = '')) THEN 'no_series_name'
              WHEN c.filing_type IN ('NPORT-P', 'NPORT-P/A') AND p.net_assets IS NULL THEN 'no_net_assets'
         END AS reason
  FROM (SELECT DISTINCT txt_endpoint, filing_type FROM selected
        WHERE txt_endpoint IN (SELECT txt_endpoint FROM filings)
          AND txt_endpoint IN (SELECT txt_endpoint FROM watched_decl)) c
  JOIN headers h USING (txt_endpoint) JOIN nport p USING (txt_endpoint)
)
SELECT txt_endpoint, filing_type, reason FROM candidates WHERE reason IS NOT NULL
