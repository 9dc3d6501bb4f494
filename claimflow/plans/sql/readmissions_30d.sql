, ev AS (SELECT DISTINCT patient_id, event_ts, trigger_event FROM hl7_once
         WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL),
d AS (SELECT DISTINCT patient_id, event_ts FROM ev WHERE trigger_event = 'A03'),
a AS (SELECT patient_id, event_ts FROM ev WHERE trigger_event = 'A01'),
m AS (
    SELECT d.patient_id, d.event_ts AS discharge_ts, min(a.event_ts) AS readmit_ts
    FROM d JOIN a ON a.patient_id = d.patient_id AND a.event_ts > d.event_ts
    GROUP BY d.patient_id, d.event_ts
)
SELECT patient_id, discharge_ts, readmit_ts,
       epoch_us(readmit_ts - discharge_ts) / 86400000000.0 AS days_between
FROM m WHERE readmit_ts <= discharge_ts + INTERVAL 30 DAY
