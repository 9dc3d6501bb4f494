SELECT CAST(regexp_extract(path, 'run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS run_date, source,
       count(*) AS file_count, sum(length) AS total_bytes, count(*) FILTER (WHERE length <= 2) AS empty_files
FROM landed_files
WHERE source IS NOT NULL AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')
GROUP BY ALL
