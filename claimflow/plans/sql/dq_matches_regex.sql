SELECT 'regex:diagnosis_code' AS rule, v AS violations, n AS total_rows, v = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE diagnosis_code IS NOT NULL
                              AND NOT regexp_full_match(diagnosis_code, '[A-Z][0-9]{2,3}(\.[0-9]{1,4})?')) AS v,
             count(*) AS n FROM silver)
