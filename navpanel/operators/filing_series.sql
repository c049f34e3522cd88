WITH series_pieces AS (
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
)
SELECT txt_endpoint, series_id FROM series_named
