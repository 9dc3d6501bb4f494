SELECT id, resource_type, patient_id, status, service_date, provider_name, provider_npi, diagnosis_code,
       diagnosis_description, procedure_code, procedure_description, billed_amount, approved_amount,
       patient_responsibility, insurance_plan, _source, _ingested_at, source_file
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY TRY_CAST(_ingested_at AS TIMESTAMP) DESC NULLS LAST, resource_type DESC NULLS LAST,
                 patient_id DESC NULLS LAST, status DESC NULLS LAST, service_date DESC NULLS LAST,
                 provider_name DESC NULLS LAST, provider_npi DESC NULLS LAST, diagnosis_code DESC NULLS LAST,
                 diagnosis_description DESC NULLS LAST, procedure_code DESC NULLS LAST,
                 procedure_description DESC NULLS LAST, billed_amount DESC NULLS LAST,
                 approved_amount DESC NULLS LAST, patient_responsibility DESC NULLS LAST,
                 insurance_plan DESC NULLS LAST, _source DESC NULLS LAST, _ingested_at DESC NULLS LAST,
                 source_file DESC NULLS LAST) AS rn
    FROM claim_records WHERE id IS NOT NULL
) WHERE rn = 1
