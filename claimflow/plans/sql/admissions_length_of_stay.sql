, ev AS (SELECT * FROM hl7_once WHERE patient_id IS NOT NULL AND event_ts IS NOT NULL),
a AS (SELECT * FROM ev WHERE trigger_event = 'A01'),
nxt AS (
    SELECT a.control_id, min(b.event_ts) AS next_admit
    FROM a LEFT JOIN a b ON b.patient_id = a.patient_id AND b.event_ts > a.event_ts
    GROUP BY a.control_id
),
dis AS (
    SELECT a.control_id, min(d.event_ts) AS discharge_ts
    FROM a JOIN nxt USING (control_id)
    JOIN ev d ON d.patient_id = a.patient_id AND d.trigger_event = 'A03' AND d.event_ts >= a.event_ts
         AND (nxt.next_admit IS NULL OR d.event_ts < nxt.next_admit)
    GROUP BY a.control_id
)
SELECT a.control_id, a.patient_id, a.ward, a.event_ts AS admit_ts, dis.discharge_ts,
       epoch_us(dis.discharge_ts - a.event_ts) / 86400000000.0 AS los_days
FROM a LEFT JOIN dis USING (control_id)
