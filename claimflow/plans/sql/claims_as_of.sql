, asof_valid AS (
    SELECT * FROM valid_claims WHERE ingested_at <= TIMESTAMP '2024-12-31 23:59:59.999999'
)
SELECT claim_id, patient_id, service_date, service_year, service_month, provider_name, provider_npi,
       diagnosis_code, diagnosis_description, procedure_code, procedure_description, claim_status,
       is_denied, billed_amount, approved_amount, patient_responsibility, insurance_plan,
       'REDACTED' AS patient_name, 'REDACTED' AS patient_dob, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY claim_id
        ORDER BY ingested_at DESC NULLS LAST, patient_id DESC NULLS LAST, service_date DESC NULLS LAST,
                 provider_name DESC NULLS LAST, provider_npi DESC NULLS LAST,
                 diagnosis_code DESC NULLS LAST,
                 procedure_code DESC NULLS LAST,
                 claim_status DESC NULLS LAST, is_denied DESC, billed_amount DESC NULLS LAST,
                 approved_amount DESC NULLS LAST, insurance_plan DESC NULLS LAST,
                 diagnosis_description DESC NULLS LAST, procedure_description DESC NULLS LAST) AS rn
    FROM asof_valid
) WHERE rn = 1
