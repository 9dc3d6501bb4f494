, sent AS (
    SELECT *, CASE WHEN regexp_full_match(service_date, '[0-9]{8}')
                   THEN strftime(try_strptime(service_date, '%Y%m%d'), '%Y-%m-%d') END AS compact
    FROM claim_records WHERE resource_type = 'Claim'
),
repaired_text AS (
    SELECT * REPLACE (coalesce(compact, service_date) AS service_date, trim(status, ' ') AS status),
        list_filter([CASE WHEN compact IS NOT NULL THEN 'service_date' END,
                     CASE WHEN status <> trim(status, ' ') THEN 'status' END], lambda x: x IS NOT NULL) AS repaired_fields
    FROM sent
),
repaired AS (
    SELECT id AS claim_id, patient_id, CAST(try_strptime(service_date, '%Y-%m-%d') AS DATE) AS service_date,
        provider_name, provider_npi, trim(upper(diagnosis_code)) AS diagnosis_code, diagnosis_description,
        trim(upper(procedure_code)) AS procedure_code, procedure_description, upper(status) AS claim_status,
        CASE WHEN status = 'DENIED' THEN 1 ELSE 0 END AS is_denied,
        TRY_CAST(CASE WHEN billed_amount NOT LIKE '%,%' THEN billed_amount END AS DOUBLE) AS billed_amount,
        TRY_CAST(CASE WHEN approved_amount NOT LIKE '%,%' THEN approved_amount END AS DOUBLE) AS approved_amount,
        insurance_plan, TRY_CAST(_ingested_at AS TIMESTAMP) AS ingested_at, repaired_fields
    FROM repaired_text
    WHERE len(repaired_fields) > 0 AND regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
newest AS (
    SELECT * FROM repaired
    WHERE claim_id IS NOT NULL AND billed_amount > 0 AND service_date IS NOT NULL
      AND claim_status IN ('APPROVED', 'DENIED', 'PENDING', 'ADJUSTED')
    QUALIFY row_number() OVER (
        PARTITION BY claim_id
        ORDER BY ingested_at DESC NULLS LAST, patient_id DESC NULLS LAST, service_date DESC, provider_name DESC NULLS LAST,
                 provider_npi DESC NULLS LAST, diagnosis_code DESC NULLS LAST, procedure_code DESC NULLS LAST,
                 claim_status DESC, is_denied DESC, billed_amount DESC, approved_amount DESC NULLS LAST,
                 insurance_plan DESC NULLS LAST, repaired_fields DESC, diagnosis_description DESC NULLS LAST,
                 procedure_description DESC NULLS LAST) = 1
)
SELECT n.claim_id, n.patient_id, n.service_date, CAST(year(n.service_date) AS INTEGER) AS service_year,
    CAST(month(n.service_date) AS INTEGER) AS service_month, n.provider_name, n.provider_npi, n.diagnosis_code,
    n.diagnosis_description, n.procedure_code, n.procedure_description, n.claim_status, n.is_denied, n.billed_amount,
    n.approved_amount, n.billed_amount - coalesce(n.approved_amount, 0.0) AS patient_responsibility, n.insurance_plan,
    'REDACTED' AS patient_name, 'REDACTED' AS patient_dob, n.ingested_at, n.repaired_fields
FROM newest n LEFT JOIN silver s USING (claim_id)
WHERE s.claim_id IS NULL OR n.ingested_at > s.ingested_at OR (s.ingested_at IS NULL AND n.ingested_at IS NOT NULL)
