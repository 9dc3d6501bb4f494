, r AS (
    SELECT *, list_filter([
        CASE WHEN resource_type IS DISTINCT FROM 'Claim' THEN 'not_a_claim' END,
        CASE WHEN id IS NULL THEN 'missing_id' END,
        CASE WHEN NOT coalesce(
            CASE WHEN regexp_full_match(billed_amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                      OR billed_amount = 'NaN' THEN TRY_CAST(billed_amount AS DOUBLE) END > 0, false)
             THEN 'bad_billed_amount' END,
        CASE WHEN NOT regexp_full_match(coalesce(service_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  OR try_strptime(service_date, '%Y-%m-%d') IS NULL THEN 'bad_service_date' END,
        CASE WHEN NOT coalesce(upper(status) IN ('APPROVED', 'DENIED', 'PENDING', 'ADJUSTED'), false) THEN 'bad_status' END
    ], lambda x: x IS NOT NULL) AS reject_reasons
    FROM claim_records
)
SELECT id, resource_type, patient_id, status, service_date, provider_name, provider_npi, diagnosis_code,
       diagnosis_description, procedure_code, procedure_description, billed_amount, approved_amount,
       patient_responsibility, insurance_plan, _source, _ingested_at, source_file, reject_reasons
FROM r WHERE len(reject_reasons) > 0
