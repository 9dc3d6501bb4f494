typed_claims AS (
    SELECT
        id AS claim_id,
        patient_id,
        CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(service_date, '%Y-%m-%d') AS DATE) END AS service_date,
        provider_name,
        provider_npi,
        trim(upper(diagnosis_code)) AS diagnosis_code,
        diagnosis_description,
        trim(upper(procedure_code)) AS procedure_code,
        procedure_description,
        upper(status) AS claim_status,
        CASE WHEN status = 'DENIED' THEN 1 ELSE 0 END AS is_denied,
        CASE WHEN regexp_full_match(billed_amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                  OR billed_amount = 'NaN' THEN TRY_CAST(billed_amount AS DOUBLE) END AS billed_amount,
        CASE WHEN regexp_full_match(approved_amount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                  OR approved_amount = 'NaN' THEN TRY_CAST(approved_amount AS DOUBLE) END AS approved_amount,
        insurance_plan,
        TRY_CAST(_ingested_at AS TIMESTAMP) AS ingested_at,
        resource_type
    FROM claim_records
),
typed_full AS (
    SELECT *,
        CAST(year(service_date) AS INTEGER) AS service_year,
        CAST(month(service_date) AS INTEGER) AS service_month,
        billed_amount - coalesce(approved_amount, 0.0) AS patient_responsibility
    FROM typed_claims
),
valid_claims AS (
    SELECT * FROM typed_full
    WHERE resource_type = 'Claim'
      AND claim_id IS NOT NULL AND billed_amount > 0 AND service_date IS NOT NULL
      AND claim_status IN ('APPROVED', 'DENIED', 'PENDING', 'ADJUSTED')
),
silver AS (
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
        FROM valid_claims
    ) WHERE rn = 1
),
hl7_segments AS (
    SELECT path, message, string_split_regex(message, '\r\n|\r|\n') AS segs FROM hl7_messages
),
hl7_fields AS (
    SELECT path, message,
        string_split(list_filter(segs, lambda s: s = 'MSH' OR starts_with(s, 'MSH|'))[1], '|') AS msh,
        string_split(list_filter(segs, lambda s: s = 'EVN' OR starts_with(s, 'EVN|'))[1], '|') AS evn,
        string_split(list_filter(segs, lambda s: s = 'PID' OR starts_with(s, 'PID|'))[1], '|') AS pid,
        string_split(list_filter(segs, lambda s: s = 'PV1' OR starts_with(s, 'PV1|'))[1], '|') AS pv1,
        string_split(list_filter(segs, lambda s: s = 'DG1' OR starts_with(s, 'DG1|'))[1], '|') AS dg1
    FROM hl7_segments
),
hl7 AS (
    SELECT path,
        nullif(msh[3], '') AS sending_app, nullif(msh[4], '') AS sending_facility,
        nullif(msh[5], '') AS receiving_app, nullif(msh[6], '') AS receiving_facility,
        CASE WHEN regexp_full_match(msh[7], '[0-9]{14}') THEN try_strptime(msh[7], '%Y%m%d%H%M%S') END AS message_ts,
        nullif(string_split(msh[9], '^')[1], '') AS message_type, nullif(string_split(msh[9], '^')[2], '') AS trigger_event,
        nullif(msh[10], '') AS control_id, nullif(msh[11], '') AS processing_id, nullif(msh[12], '') AS version,
        nullif(evn[2], '') AS event_code,
        CASE WHEN regexp_full_match(evn[3], '[0-9]{14}') THEN try_strptime(evn[3], '%Y%m%d%H%M%S') END AS event_ts,
        nullif(string_split(pid[4], '^')[1], '') AS patient_id, nullif(string_split(pid[4], '^')[4], '') AS assigning_authority,
        nullif(string_split(pid[6], '^')[1], '') AS family_name, nullif(string_split(pid[6], '^')[2], '') AS given_name,
        CASE WHEN regexp_full_match(pid[8], '[0-9]{8}') THEN CAST(try_strptime(pid[8], '%Y%m%d') AS DATE) END AS birth_date,
        nullif(pid[9], '') AS gender,
        nullif(string_split(pid[12], '^')[1], '') AS city, nullif(string_split(pid[12], '^')[3], '') AS state,
        nullif(string_split(pid[12], '^')[5], '') AS country,
        nullif(pv1[3], '') AS patient_class,
        nullif(string_split(pv1[4], '^')[1], '') AS ward, nullif(string_split(pv1[4], '^')[2], '') AS room,
        nullif(string_split(pv1[4], '^')[3], '') AS bed, nullif(pv1[5], '') AS admission_type,
        nullif(string_split(pv1[7], '^')[1], '') AS doctor_id, nullif(string_split(pv1[7], '^')[2], '') AS doctor_family,
        nullif(string_split(pv1[7], '^')[3], '') AS doctor_given,
        nullif(string_split(dg1[4], '^')[1], '') AS diagnosis_code, nullif(string_split(dg1[4], '^')[2], '') AS diagnosis_description,
        message
    FROM hl7_fields
),
hl7_once AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY control_id ORDER BY path) AS rn FROM hl7 WHERE control_id IS NOT NULL
    ) WHERE rn = 1
),
labs_typed AS (
    SELECT result_id, nullif(patient_id, '') AS patient_id, nullif(order_id, '') AS order_id,
        nullif(test_code, '') AS test_code, nullif(test_name, '') AS test_name,
        nullif(result_value, '') AS result_value, nullif(unit, '') AS unit,
        nullif(reference_range, '') AS reference_range, nullif(abnormal_flag, '') AS abnormal_flag,
        nullif(collected_at, '') AS collected_at, nullif(reported_at, '') AS reported_at,
        nullif(result_status, '') AS result_status, nullif(source_file, '') AS source_file,
        CASE WHEN regexp_full_match(result_value, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)') THEN TRY_CAST(result_value AS DOUBLE) END AS value_num,
        CASE WHEN regexp_full_match(collected_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
             THEN TRY_CAST(collected_at AS TIMESTAMP) END AS collected_ts,
        CASE WHEN regexp_full_match(reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
             THEN TRY_CAST(reported_at AS TIMESTAMP) END AS reported_ts
    FROM lab_results
),
labs_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY reported_ts DESC NULLS LAST,
            patient_id DESC NULLS LAST, order_id DESC NULLS LAST, test_code DESC NULLS LAST, test_name DESC NULLS LAST,
            result_value DESC NULLS LAST, unit DESC NULLS LAST, reference_range DESC NULLS LAST,
            abnormal_flag DESC NULLS LAST, collected_at DESC NULLS LAST, reported_at DESC NULLS LAST,
            result_status DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
        FROM labs_typed
    ) WHERE rn = 1
),
patients_current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT id AS patient_id, name[1].family AS family_name, name[1].given AS given_names, gender, birth_date,
            address[1].city AS city, address[1].state AS state, address[1].postal_code AS postal_code,
            address[1].country AS country,
            list_filter(telecom, lambda t: t.system = 'phone')[1].value AS phone,
            TRY_CAST(meta.last_updated AS TIMESTAMPTZ)::TIMESTAMP AS last_updated, meta.version_id AS version_id,
            row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(meta.last_updated AS TIMESTAMPTZ) DESC NULLS LAST,
                name[1].family DESC NULLS LAST, name[1].given DESC NULLS LAST, gender DESC NULLS LAST,
                birth_date DESC NULLS LAST, address[1].city DESC NULLS LAST, address[1].state DESC NULLS LAST,
                address[1].postal_code DESC NULLS LAST, address[1].country DESC NULLS LAST,
                list_filter(telecom, lambda t: t.system = 'phone')[1].value DESC NULLS LAST,
                meta.version_id DESC NULLS LAST) AS rn
        FROM patient_records
    ) WHERE rn = 1
),
calendar AS (
    SELECT CAST(unnest(generate_series(
        (SELECT min(date_trunc('month', service_date)) FROM valid_claims)::TIMESTAMP,
        (SELECT max(date_trunc('month', ingested_at)) FROM typed_claims)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS as_of_month
),
claims_development AS (
    SELECT service_month, as_of_month, CAST(date_diff('month', service_month, as_of_month) AS INTEGER) AS dev_months,
           count(*) AS claims, sum(CASE WHEN isnan(billed_amount) THEN 0 ELSE billed_amount END) AS total_billed
    FROM (
        SELECT as_of_month, CAST(date_trunc('month', service_date) AS DATE) AS service_month, billed_amount,
               row_number() OVER (PARTITION BY as_of_month, claim_id ORDER BY ingested_at DESC,
                   date_trunc('month', service_date) DESC,
                   CASE WHEN isnan(billed_amount) THEN 0 ELSE billed_amount END DESC) AS rn
        FROM calendar JOIN valid_claims ON ingested_at < as_of_month + INTERVAL 1 MONTH
    ) WHERE rn = 1 AND service_month <= as_of_month
    GROUP BY service_month, as_of_month
)
