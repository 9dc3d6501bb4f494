, timeline AS (
    SELECT patient_id, CAST(service_date AS TIMESTAMP) AS event_time, 'claim' AS source, claim_id AS event_id,
           claim_status AS event, diagnosis_code AS code
    FROM silver
    UNION ALL
    SELECT patient_id, event_ts, 'hl7', control_id, trigger_event, trim(upper(diagnosis_code), ' ') FROM hl7_once
    UNION ALL
    SELECT patient_id, coalesce(collected_ts, reported_ts), 'lab', CAST(result_id AS VARCHAR), result_status, test_code
    FROM labs_latest
)
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY event_time, source, event_id) AS event_no,
       event_time, source, event_id, event, code
FROM timeline WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
