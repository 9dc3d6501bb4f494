SELECT coalesce(p.state, 'unknown') AS state, count(*) AS claims, count(DISTINCT s.patient_id) AS patients,
       sum(s.billed_amount) AS total_billed, CAST(sum(s.is_denied) AS BIGINT) AS denied
FROM silver s LEFT JOIN patients_current p USING (patient_id)
GROUP BY 1
