SELECT patient_id, min(service_date) AS episode_start, max(service_date) AS episode_end, count(*) AS claims,
       count(DISTINCT provider_npi) AS providers,
       coalesce(list_sort(list(DISTINCT diagnosis_code) FILTER (diagnosis_code IS NOT NULL)), []) AS diagnosis_codes,
       sum(billed_amount) AS total_billed, sum(approved_amount) AS total_approved
FROM (
    SELECT *, sum(is_new) OVER (PARTITION BY patient_id ORDER BY service_date) AS episode
    FROM (
        SELECT *, CASE WHEN service_date - lag(service_date) OVER (PARTITION BY patient_id ORDER BY service_date) <= 30
                       THEN 0 ELSE 1 END AS is_new
        FROM silver WHERE patient_id IS NOT NULL
    )
)
GROUP BY patient_id, episode
