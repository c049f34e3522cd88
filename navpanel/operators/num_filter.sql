WITH num_rows AS (
  SELECT CASE WHEN adsh IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE adsh END AS adsh, CASE WHEN tag IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE tag END AS tag, CASE WHEN series IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE series END AS series, CASE WHEN "class" IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE "class" END AS "class",
         CASE WHEN regexp_matches(value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND NOT isinf(TRY_CAST(value AS DOUBLE))
              AND NOT isnan(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS value,
         CASE WHEN regexp_matches(archive, '(^|/)[0-9]{4}-[0-9]{2}-[0-9]{2}\.zip$') THEN CAST(try_strptime(regexp_extract(archive, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 1), '%Y-%m-%d') AS DATE) END AS source_quarter
  FROM num_facts
),
num_kept AS (
  SELECT * FROM num_rows
  WHERE tag IN ('ExpensesOverAssets', 'NetExpensesOverAssets', 'AverageAnnualReturnYear01', 'AverageAnnualReturnYear05', 'AverageAnnualReturnYear10', 'AverageAnnualReturnSinceInception') AND "class" IS NOT NULL
    AND series IN (SELECT series_id FROM watch_series)
)
SELECT * FROM num_kept
