SELECT CAST(run_date AS DATE) AS run_date,
       CASE WHEN source IS NULL OR regexp_matches(path, '(^|/)[_.][^/]*$') THEN 'stray' ELSE source END AS source,
       count(*) AS files, sum(length) AS bytes, count(*) FILTER (WHERE length <= 2) AS empty_files,
       count(*) FILTER (WHERE CAST(modification_time AS DATE) > CAST(run_date AS DATE)) AS late_files,
       max(modification_time) AS last_modified
FROM landed_files GROUP BY ALL
