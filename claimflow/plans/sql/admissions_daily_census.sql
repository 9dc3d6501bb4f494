SELECT CAST(event_ts AS DATE) AS event_date, ward,
       count(*) FILTER (WHERE trigger_event = 'A01') AS admissions,
       count(*) FILTER (WHERE trigger_event = 'A03') AS discharges,
       count(DISTINCT patient_id) FILTER (WHERE trigger_event = 'A01') AS admitted_patients
FROM hl7_once
WHERE event_ts IS NOT NULL AND trigger_event IN ('A01', 'A03')
GROUP BY ALL
