, d AS (
    SELECT DISTINCT CAST(run_date AS DATE) AS run_date FROM landed_files
    WHERE source = 'fhir_claims' AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')
), cal AS (
    SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM d
)
SELECT c.run_date, CAST(c.run_date - (SELECT max(run_date) FROM d WHERE d.run_date < c.run_date) AS INTEGER) AS days_since_previous
FROM cal c WHERE c.run_date NOT IN (SELECT run_date FROM d)
