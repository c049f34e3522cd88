SELECT DISTINCT regexp_replace(cik, '^0+', '') AS cik FROM watch_ciks
