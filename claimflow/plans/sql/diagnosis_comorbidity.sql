, coded AS (
    SELECT DISTINCT patient_id, diagnosis_code AS code FROM silver
    WHERE patient_id IS NOT NULL AND diagnosis_code IS NOT NULL
),
having_code AS (SELECT code, count(*) AS n FROM coded GROUP BY code)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both, any_value(x.n) AS patients_a,
       any_value(y.n) AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM coded) / (any_value(x.n) * any_value(y.n)) AS lift
FROM coded a JOIN coded b ON a.patient_id = b.patient_id AND a.code < b.code
JOIN having_code x ON x.code = a.code JOIN having_code y ON y.code = b.code
GROUP BY a.code, b.code
