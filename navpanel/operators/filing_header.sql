WITH headers AS (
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
)
SELECT * FROM headers
