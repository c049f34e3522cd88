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
sub_rows AS (
  SELECT CASE WHEN adsh IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE adsh END AS adsh,
         CASE WHEN cik IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL WHEN regexp_matches(cik, '^[0-9]+$') THEN TRY_CAST(cik AS BIGINT) END AS cik,
         CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE name END AS name, CASE WHEN form IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE form END AS form,
         coalesce(CASE WHEN regexp_matches(CASE WHEN filed IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE filed END, '^[0-9]{8}$') THEN CAST(try_strptime(CASE WHEN filed IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE filed END, '%Y%m%d') AS DATE) END, CASE WHEN regexp_matches(CASE WHEN filed IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE filed END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(CASE WHEN filed IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE filed END, '%Y-%m-%d') AS DATE) END) AS filed,
         coalesce(CASE WHEN regexp_matches(CASE WHEN effdate IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE effdate END, '^[0-9]{8}$') THEN CAST(try_strptime(CASE WHEN effdate IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE effdate END, '%Y%m%d') AS DATE) END, CASE WHEN regexp_matches(CASE WHEN effdate IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE effdate END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(CASE WHEN effdate IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE effdate END, '%Y-%m-%d') AS DATE) END) AS effdate,
         CASE WHEN regexp_matches(archive, '(^|/)[0-9]{4}-[0-9]{2}-[0-9]{2}\.zip$') THEN CAST(try_strptime(regexp_extract(archive, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 1), '%Y-%m-%d') AS DATE) END AS source_quarter
  FROM submissions
),
num_rows AS (
  SELECT CASE WHEN adsh IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE adsh END AS adsh, CASE WHEN tag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE tag END AS tag, CASE WHEN series IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE series END AS series, CASE WHEN "class" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE "class" END AS "class",
         CASE WHEN regexp_matches(value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(value AS DOUBLE))
              AND NOT isnan(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS value,
         CASE WHEN regexp_matches(archive, '(^|/)[0-9]{4}-[0-9]{2}-[0-9]{2}\.zip$') THEN CAST(try_strptime(regexp_extract(archive, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 1), '%Y-%m-%d') AS DATE) END AS source_quarter
  FROM num_facts
),
sub_kept AS (SELECT * FROM sub_rows WHERE effdate IS NOT NULL
),
num_kept AS (
  SELECT * FROM num_rows
  WHERE tag IN ('ExpensesOverAssets', 'NetExpensesOverAssets', 'AverageAnnualReturnYear01', 'AverageAnnualReturnYear05', 'AverageAnnualReturnYear10', 'AverageAnnualReturnSinceInception') AND "class" IS NOT NULL
    AND series IN (SELECT series_id FROM watch_series)
),
joined AS (
  SELECT n.adsh, n.tag, n.series, n."class", n.value, n.source_quarter, s.cik, s.name, s.effdate, s.filed, s.form
  FROM num_kept n JOIN sub_kept s ON n.source_quarter = s.source_quarter AND n.adsh = s.adsh
),
pivoted AS (
  SELECT * FROM (
    SELECT source_quarter, adsh, "class", series, cik, name, effdate, filed, form,
           avg(CASE WHEN tag = 'ExpensesOverAssets' THEN value END) AS m0, avg(CASE WHEN tag = 'NetExpensesOverAssets' THEN value END) AS m1, avg(CASE WHEN tag = 'AverageAnnualReturnYear01' THEN value END) AS m2, avg(CASE WHEN tag = 'AverageAnnualReturnYear05' THEN value END) AS m3, avg(CASE WHEN tag = 'AverageAnnualReturnYear10' THEN value END) AS m4, avg(CASE WHEN tag = 'AverageAnnualReturnSinceInception' THEN value END) AS m5
    FROM joined
    WHERE adsh IS NOT NULL AND "class" IS NOT NULL AND series IS NOT NULL AND cik IS NOT NULL
      AND name IS NOT NULL AND effdate IS NOT NULL AND filed IS NOT NULL AND form IS NOT NULL
    GROUP BY ALL)
  WHERE coalesce(m0, m1, m2, m3, m4, m5) IS NOT NULL
),
pros_rows AS (
  SELECT adsh, form AS filing_type, filed AS filing_date, effdate AS effective_date, "class" AS class_id,
         m0 AS expense_ratio, m1 AS net_expense_ratio, m2 AS avg_ann_1yr_return, m3 AS avg_ann_5yr_return,
         m4 AS avg_ann_10yr_return, m5 AS avg_ann_return_since_inception, series AS series_id, source_quarter
  FROM pivoted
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
nq_docs AS (
  SELECT txt_endpoint, content FROM filings
  WHERE txt_endpoint IN (SELECT txt_endpoint FROM index_rows WHERE filing_type IN ('N-Q', 'N-Q/A'))
),
nq_tokens AS (
  SELECT txt_endpoint, pos,
         CASE WHEN pos = 1 THEN NULL WHEN regexp_matches(tok, '^[A-Za-z/!?]')
              THEN lower(regexp_extract(tok, '^(/?[A-Za-z][A-Za-z0-9]*)', 1)) END AS tag,
         CASE WHEN pos = 1 THEN tok
              WHEN regexp_matches(tok, '^[A-Za-z/!?]') THEN CASE WHEN strpos(tok, '>') > 0
                   THEN substr(tok, strpos(tok, '>') + 1) ELSE '' END
              ELSE '<' || tok END AS raw_text
  FROM (SELECT txt_endpoint, unnest(t) AS tok, generate_subscripts(t, 1) AS pos
        FROM (SELECT txt_endpoint, string_split(content, '<') AS t FROM nq_docs))
),
nq_nodes AS (
  SELECT txt_endpoint, pos, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(raw_text, '&nbsp;', ' '), '&reg;', '®'), '&copy;', '©'), '&trade;', '™'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&ldquo;', '“'), '&rdquo;', '”'), '&hellip;', '…'), '&bull;', '•'), '&middot;', '·'), '&sect;', '§'), '&para;', '¶'), '&deg;', '°'), '&cent;', '¢'), '&pound;', '£'), '&euro;', '€'), '&yen;', '¥'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#38;', '&'), '&#160;', ' '), '&#8212;', '—'), '&#174;', '®'), '&amp;', '&') AS text,
         sum(CASE WHEN tag = 'td' THEN 1 ELSE 0 END) OVER w AS cell_no,
         coalesce(last_value(CASE WHEN tag = 'td' THEN TRUE
                                  WHEN tag IN ('/td', 'tr', '/tr', 'table', '/table', 'th', '/th') THEN FALSE END
                             IGNORE NULLS) OVER w, FALSE) AS in_cell,
         tag = 'td' AS opens
  FROM nq_tokens
  WINDOW w AS (PARTITION BY txt_endpoint ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
nq_cells AS (
  SELECT txt_endpoint, cell_no, string_agg(text, '' ORDER BY pos) AS cell_text
  FROM nq_nodes WHERE in_cell GROUP BY txt_endpoint, cell_no
),
nq_text_nodes AS (SELECT txt_endpoint, pos, text, cell_no FROM nq_nodes WHERE text <> ''
),
nq_series AS (
  SELECT s.txt_endpoint, s.series_id, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(s.series_name, '&nbsp;', ' '), '&reg;', '®'), '&copy;', '©'), '&trade;', '™'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&ldquo;', '“'), '&rdquo;', '”'), '&hellip;', '…'), '&bull;', '•'), '&middot;', '·'), '&sect;', '§'), '&para;', '¶'), '&deg;', '°'), '&cent;', '¢'), '&pound;', '£'), '&euro;', '€'), '&yen;', '¥'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#38;', '&'), '&#160;', ' '), '&#8212;', '—'), '&#174;', '®'), '&amp;', '&') AS name,
         CASE WHEN strpos(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(s.series_name, '&nbsp;', ' '), '&reg;', '®'), '&copy;', '©'), '&trade;', '™'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&ldquo;', '“'), '&rdquo;', '”'), '&hellip;', '…'), '&bull;', '•'), '&middot;', '·'), '&sect;', '§'), '&para;', '¶'), '&deg;', '°'), '&cent;', '¢'), '&pound;', '£'), '&euro;', '€'), '&yen;', '¥'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#38;', '&'), '&#160;', ' '), '&#8212;', '—'), '&#174;', '®'), '&amp;', '&'), ' ') > 0
              THEN regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(s.series_name, '&nbsp;', ' '), '&reg;', '®'), '&copy;', '©'), '&trade;', '™'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&ldquo;', '“'), '&rdquo;', '”'), '&hellip;', '…'), '&bull;', '•'), '&middot;', '·'), '&sect;', '§'), '&para;', '¶'), '&deg;', '°'), '&cent;', '¢'), '&pound;', '£'), '&euro;', '€'), '&yen;', '¥'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#38;', '&'), '&#160;', ' '), '&#8212;', '—'), '&#174;', '®'), '&amp;', '&'), '^[^ ]* ', '') ELSE replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(s.series_name, '&nbsp;', ' '), '&reg;', '®'), '&copy;', '©'), '&trade;', '™'), '&mdash;', '—'), '&ndash;', '–'), '&lsquo;', '‘'), '&rsquo;', '’'), '&ldquo;', '“'), '&rdquo;', '”'), '&hellip;', '…'), '&bull;', '•'), '&middot;', '·'), '&sect;', '§'), '&para;', '¶'), '&deg;', '°'), '&cent;', '¢'), '&pound;', '£'), '&euro;', '€'), '&yen;', '¥'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#38;', '&'), '&#160;', ' '), '&#8212;', '—'), '&#174;', '®'), '&amp;', '&') END AS skey,
         CASE WHEN EXISTS (SELECT 1 FROM nq_text_nodes n WHERE n.txt_endpoint = s.txt_endpoint
                           AND contains(n.text, 'Name of Fund')) THEN 3 ELSE 2 END AS anchor_rank
  FROM series_named s
  WHERE s.txt_endpoint IN (SELECT txt_endpoint FROM nq_docs)
    AND s.series_id IN (SELECT series_id FROM watch_series)
),
nq_anchor AS (
  SELECT txt_endpoint, series_id, pos AS anchor_pos FROM (
    SELECT s.txt_endpoint, s.series_id, n.pos, s.anchor_rank,
           row_number() OVER (PARTITION BY s.txt_endpoint, s.series_id ORDER BY n.pos) AS hit
    FROM nq_series s JOIN nq_text_nodes n ON n.txt_endpoint = s.txt_endpoint AND contains(n.text, s.skey))
  WHERE hit = anchor_rank
),
nq_labels AS (
  SELECT * FROM (
    SELECT a.txt_endpoint, a.series_id, n.pos, n.cell_no, n.text,
           row_number() OVER (PARTITION BY a.txt_endpoint, a.series_id ORDER BY n.pos) AS label_rank
    FROM nq_anchor a JOIN nq_text_nodes n
      ON n.txt_endpoint = a.txt_endpoint AND n.pos > a.anchor_pos AND contains(lower(n.text), 'net assets'))
  WHERE label_rank <= 10
    AND NOT contains(lower(text), 'percentage of net assets')
    AND NOT contains(lower(text), 'percentages shown are based on net assets')
),
nq_found AS (
  SELECT txt_endpoint, series_id, cell_text FROM (
    SELECT l.txt_endpoint, l.series_id, c.cell_text,
           row_number() OVER (PARTITION BY l.txt_endpoint, l.series_id ORDER BY l.label_rank, c.cell_no) AS rn
    FROM nq_labels l JOIN nq_cells c
      ON c.txt_endpoint = l.txt_endpoint AND c.cell_no BETWEEN l.cell_no + 1 AND l.cell_no + 10
    WHERE regexp_matches(c.cell_text, ',[0-9]{3}'))
  WHERE rn = 1
),
nq_values AS (
  SELECT s.txt_endpoint, s.series_id,
         TRY_CAST(nullif(regexp_replace(f.cell_text, '[^0-9]', '', 'g'), '') AS DOUBLE) AS net_assets,
         f.cell_text AS raw_cell
  FROM nq_series s LEFT JOIN nq_found f ON f.txt_endpoint = s.txt_endpoint AND f.series_id = s.series_id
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
),
hold_rows AS (
  SELECT l.txt_endpoint, h.adsh, l.filing_type, h.filing_date, h.period_end_date, w.series_id,
         CASE WHEN l.filing_type IN ('NPORT-P', 'NPORT-P/A') THEN p.net_assets ELSE q.net_assets END AS net_assets,
         l.source_quarter
  FROM (SELECT DISTINCT txt_endpoint, filing_type, source_quarter FROM selected) l
  JOIN candidates c ON c.txt_endpoint = l.txt_endpoint AND c.filing_type = l.filing_type AND c.reason IS NULL
  JOIN headers h ON h.txt_endpoint = l.txt_endpoint
  JOIN nport p ON p.txt_endpoint = l.txt_endpoint
  JOIN watched_decl w ON w.txt_endpoint = l.txt_endpoint
  LEFT JOIN nq_values q ON q.txt_endpoint = l.txt_endpoint AND q.series_id = w.series_id
)

SELECT d AS date, last_day(date_trunc('quarter', d) + INTERVAL 2 MONTH)::DATE AS quarter_end_date FROM (
  SELECT DISTINCT d FROM (
    SELECT period_end_date AS d FROM hold_rows UNION ALL SELECT period_end_date FROM stored_holdings
    UNION ALL SELECT effective_date FROM pros_rows UNION ALL SELECT effective_date FROM stored_prospectus
    UNION ALL SELECT DATE '2010-12-31') WHERE d IS NOT NULL)
