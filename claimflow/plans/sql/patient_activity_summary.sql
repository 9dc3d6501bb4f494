, c AS (SELECT patient_id, count(*) AS n FROM silver WHERE patient_id IS NOT NULL GROUP BY 1),
h AS (SELECT patient_id, count(*) AS n FROM hl7_once WHERE patient_id IS NOT NULL GROUP BY 1),
l AS (SELECT patient_id, count(*) AS n FROM labs_latest WHERE patient_id IS NOT NULL GROUP BY 1),
ids AS (SELECT patient_id FROM c UNION SELECT patient_id FROM h UNION SELECT patient_id FROM l)
SELECT ids.patient_id, coalesce(c.n, 0) AS claims, coalesce(h.n, 0) AS hl7_messages, coalesce(l.n, 0) AS lab_results,
       ids.patient_id IN (SELECT id FROM patient_records WHERE id IS NOT NULL) AS has_record
FROM ids LEFT JOIN c USING (patient_id) LEFT JOIN h USING (patient_id) LEFT JOIN l USING (patient_id)
