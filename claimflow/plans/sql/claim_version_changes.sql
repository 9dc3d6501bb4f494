, v AS (
    SELECT DISTINCT id, resource_type, patient_id, status, service_date, provider_name, provider_npi, diagnosis_code,
           diagnosis_description, procedure_code, procedure_description, billed_amount, approved_amount,
           patient_responsibility, insurance_plan, _source, _ingested_at
    FROM claim_records
), t AS (
    SELECT *, TRY_CAST(_ingested_at AS TIMESTAMP) AS ts FROM v
    WHERE id IS NOT NULL AND TRY_CAST(_ingested_at AS TIMESTAMP) IS NOT NULL
), tied AS (
    SELECT DISTINCT id FROM t GROUP BY id, ts HAVING count(*) > 1
), o AS (
    SELECT *, lag(ts) OVER w AS prev_ts,
           lag(status) OVER w AS p_status, lag(service_date) OVER w AS p_service_date,
           lag(billed_amount) OVER w AS p_billed_amount, lag(approved_amount) OVER w AS p_approved_amount,
           lag(diagnosis_code) OVER w AS p_diagnosis_code, lag(procedure_code) OVER w AS p_procedure_code,
           lag(provider_npi) OVER w AS p_provider_npi, lag(insurance_plan) OVER w AS p_insurance_plan
    FROM t WHERE id NOT IN (SELECT id FROM tied)
    WINDOW w AS (PARTITION BY id ORDER BY ts)
)
SELECT id AS claim_id, prev_ts AS from_ingested_at, ts AS to_ingested_at,
       list_filter([
         CASE WHEN status IS DISTINCT FROM p_status THEN 'status' END,
         CASE WHEN service_date IS DISTINCT FROM p_service_date THEN 'service_date' END,
         CASE WHEN billed_amount IS DISTINCT FROM p_billed_amount THEN 'billed_amount' END,
         CASE WHEN approved_amount IS DISTINCT FROM p_approved_amount THEN 'approved_amount' END,
         CASE WHEN diagnosis_code IS DISTINCT FROM p_diagnosis_code THEN 'diagnosis_code' END,
         CASE WHEN procedure_code IS DISTINCT FROM p_procedure_code THEN 'procedure_code' END,
         CASE WHEN provider_npi IS DISTINCT FROM p_provider_npi THEN 'provider_npi' END,
         CASE WHEN insurance_plan IS DISTINCT FROM p_insurance_plan THEN 'insurance_plan' END
       ], lambda x: x IS NOT NULL) AS changed_fields
FROM o WHERE prev_ts IS NOT NULL
