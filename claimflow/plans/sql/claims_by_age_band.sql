, j AS (
    SELECT s.*, CASE WHEN regexp_full_match(p.birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(p.birth_date, '%Y-%m-%d') AS DATE) END AS bd
    FROM silver s LEFT JOIN patients_current p USING (patient_id)
), a AS (
    SELECT *, year(service_date) - year(bd)
              - CASE WHEN month(service_date) * 100 + day(service_date) < month(bd) * 100 + day(bd) THEN 1 ELSE 0 END AS age
    FROM j
)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age <= 17 THEN '0-17' WHEN age <= 34 THEN '18-34'
            WHEN age <= 49 THEN '35-49' WHEN age <= 64 THEN '50-64' ELSE '65+' END AS band,
       count(*) AS claims, count(DISTINCT patient_id) AS patients, sum(billed_amount) AS total_billed,
       avg(billed_amount) AS avg_billed
FROM a GROUP BY 1
