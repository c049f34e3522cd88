WITH sub_rows AS (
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
prospectus AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT adsh, filing_type, filing_date, effective_date, class_id, expense_ratio, net_expense_ratio,
           avg_ann_1yr_return, avg_ann_5yr_return, avg_ann_10yr_return, avg_ann_return_since_inception,
           source_quarter,
           row_number() OVER (PARTITION BY class_id, effective_date
             ORDER BY source_quarter DESC NULLS LAST, adsh DESC NULLS LAST, ld DESC, series_id DESC NULLS LAST) AS rn
    FROM (SELECT *, NULL::VARCHAR AS series_id, load_id AS ld FROM stored_prospectus
          UNION ALL BY NAME
          SELECT *, 9223372036854775807 AS ld FROM pros_rows)
    WHERE class_id IS NOT NULL AND effective_date IS NOT NULL)
  WHERE rn = 1
),
entities AS (
  SELECT class_id, series_id, cik, company FROM (
    SELECT "class" AS class_id, series AS series_id, cik, name AS company,
           row_number() OVER (PARTITION BY "class" ORDER BY source_quarter DESC NULLS LAST, adsh DESC NULLS LAST,
                              series DESC NULLS LAST, cik DESC NULLS LAST, name DESC NULLS LAST) AS rn
    FROM pivoted)
  WHERE rn = 1
),
pbs AS (
  SELECT p.*, e.series_id, e.cik, e.company, last_day(date_trunc('quarter', p.effective_date) + INTERVAL 2 MONTH)::DATE AS quarter_end_date
  FROM prospectus p JOIN entities e USING (class_id)
),
qfm AS (
  SELECT series_id, quarter_end_date,
         arg_max(filing_type, (effective_date, adsh, class_id)) AS prospectus_filing_type,
         arg_max(cik, (effective_date, adsh, class_id)) AS cik,
         arg_max(company, (effective_date, adsh, class_id)) AS company,
         avg(expense_ratio) AS average_expense_ratio, avg(net_expense_ratio) AS average_net_expense_ratio,
         avg(avg_ann_1yr_return) AS average_annual_1yr_return, avg(avg_ann_5yr_return) AS average_annual_5yr_return,
         avg(avg_ann_10yr_return) AS average_annual_10yr_return,
         avg(avg_ann_return_since_inception) AS average_annual_return_since_inception
  FROM pbs GROUP BY 1, 2
),
calendar AS (
  SELECT last_day(date_trunc('quarter', d) + INTERVAL 2 MONTH)::DATE AS quarter
  FROM (SELECT min(effective_date) AS lo, max(effective_date) AS hi FROM prospectus) b,
       LATERAL (SELECT unnest(generate_series(date_trunc('quarter', b.lo), date_trunc('quarter', b.hi),
                INTERVAL 3 MONTH))::DATE AS d)
  WHERE b.lo IS NOT NULL
),
spine AS (
  SELECT s.series_id, c.quarter AS quarter_end_date
  FROM (SELECT series_id, min(quarter_end_date) AS lo, max(quarter_end_date) AS hi FROM qfm GROUP BY 1) s
  JOIN calendar c ON c.quarter BETWEEN s.lo AND s.hi
),
gaps AS (
  SELECT s.series_id, s.quarter_end_date, q.series_id IS NOT NULL AS reported,
         q.prospectus_filing_type, q.cik, q.company, q.average_expense_ratio, q.average_net_expense_ratio,
         q.average_annual_1yr_return, q.average_annual_5yr_return, q.average_annual_10yr_return,
         q.average_annual_return_since_inception
  FROM spine s LEFT JOIN qfm q USING (series_id, quarter_end_date)
),
imputed AS (
  SELECT g.series_id, g.quarter_end_date, g.prospectus_filing_type,
         coalesce(g.cik, p.cik) AS cik_impute, coalesce(g.company, p.company) AS company_impute,
         g.average_expense_ratio, coalesce(g.average_expense_ratio, p.average_expense_ratio) AS average_expense_ratio_impute,
         g.average_net_expense_ratio,
         coalesce(g.average_net_expense_ratio, p.average_net_expense_ratio) AS average_net_expense_ratio_impute,
         g.average_annual_1yr_return, g.average_annual_5yr_return, g.average_annual_10yr_return,
         g.average_annual_return_since_inception
  FROM gaps g LEFT JOIN LATERAL (
    SELECT * FROM gaps r WHERE r.series_id = g.series_id AND r.reported AND r.quarter_end_date < g.quarter_end_date
    ORDER BY r.quarter_end_date DESC LIMIT 1) p ON TRUE
)
SELECT * FROM imputed
