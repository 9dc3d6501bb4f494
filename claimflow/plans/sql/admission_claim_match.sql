, a AS (
    SELECT control_id, patient_id, CAST(event_ts AS DATE) AS admit_date FROM hl7_once
    WHERE trigger_event = 'A01' AND patient_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT a.control_id, a.patient_id, a.admit_date, count(s.claim_id) AS claims, sum(s.billed_amount) AS billed,
       a.patient_id IN (SELECT id FROM patient_records WHERE id IS NOT NULL) AS known_patient
FROM a LEFT JOIN silver s ON s.patient_id = a.patient_id
     AND s.service_date BETWEEN a.admit_date AND a.admit_date + INTERVAL 30 DAY
GROUP BY a.control_id, a.patient_id, a.admit_date
