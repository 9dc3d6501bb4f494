SELECT upper(trim(diagnosis_code)) AS code, trigger_event, count(*) AS messages,
       count(DISTINCT patient_id) AS patients, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM hl7_once
WHERE diagnosis_code IS NOT NULL AND upper(trim(diagnosis_code)) <> ''
GROUP BY ALL
