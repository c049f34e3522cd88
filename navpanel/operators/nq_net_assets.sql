WITH index_rows AS (
  SELECT cik, filing_type, CASE WHEN regexp_matches(filing_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(filing_date, '%Y-%m-%d') AS DATE) END AS filing_date, txt_endpoint,
         CASE WHEN regexp_matches(source_file, '(^|/)([0-9]{4})-QTR([1-4])\.tsv$') THEN last_day(make_date(CAST(regexp_extract(source_file, '([0-9]{4})-QTR([1-4])\.tsv$', 1) AS INTEGER), CAST(regexp_extract(source_file, '([0-9]{4})-QTR([1-4])\.tsv$', 2) AS INTEGER) * 3, 1)) END AS source_quarter
  FROM filing_index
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
)

SELECT l.txt_endpoint, l.filing_type, v.series_id, v.net_assets, v.raw_cell
FROM (SELECT DISTINCT txt_endpoint, filing_type FROM index_rows WHERE filing_type IN ('N-Q', 'N-Q/A')) l
JOIN nq_values v USING (txt_endpoint)
