SELECT 'index' AS source_kind, source_file AS source_name, CASE WHEN regexp_matches(source_file, '(^|/)([0-9]{4})-QTR([1-4])\.tsv$') THEN last_day(make_date(CAST(regexp_extract(source_file, '([0-9]{4})-QTR([1-4])\.tsv$', 1) AS INTEGER), CAST(regexp_extract(source_file, '([0-9]{4})-QTR([1-4])\.tsv$', 2) AS INTEGER) * 3, 1)) END AS source_quarter
FROM (SELECT DISTINCT source_file FROM filing_index)
UNION ALL
SELECT 'archive', archive, CASE WHEN regexp_matches(archive, '(^|/)[0-9]{4}-[0-9]{2}-[0-9]{2}\.zip$') THEN CAST(try_strptime(regexp_extract(archive, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.zip$', 1), '%Y-%m-%d') AS DATE) END
FROM (SELECT archive FROM submissions UNION SELECT archive FROM num_facts)
