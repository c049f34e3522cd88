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
)
SELECT * FROM joined
