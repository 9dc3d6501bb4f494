, r AS (
    SELECT *, CAST(regexp_extract(source_file, 'run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS run_date
    FROM claim_records
), per_day AS (
    SELECT run_date, count(*) AS received, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r r2 WHERE r2.run_date IS NOT DISTINCT FROM r.run_date)) AS exact_repeats
    FROM r GROUP BY run_date
), ids AS (
    SELECT DISTINCT id, run_date FROM r WHERE id IS NOT NULL
), firsts AS (
    SELECT id, min(run_date) AS first_day FROM ids GROUP BY id
), idc AS (
    SELECT run_date, count(*) AS distinct_ids, count(*) FILTER (WHERE first_day < run_date) AS resent_ids
    FROM ids JOIN firsts USING (id) GROUP BY run_date
)
SELECT run_date, received, exact_repeats, coalesce(distinct_ids, 0) AS distinct_ids, coalesce(resent_ids, 0) AS resent_ids,
       CAST(round(CAST(CAST((exact_repeats + coalesce(resent_ids, 0)) * 100.0 / received AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS repeat_pct
FROM per_day LEFT JOIN idc USING (run_date)
