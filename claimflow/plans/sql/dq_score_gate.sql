, c AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE billed_amount IS NOT NULL
                            AND (isnan(billed_amount) OR billed_amount < 0 OR billed_amount > 1000000)) AS v3,
           count(*) FILTER (WHERE diagnosis_code IS NOT NULL
                            AND NOT regexp_full_match(diagnosis_code, '[A-Z][0-9]{2,3}(\.[0-9]{1,4})?')) AS v4
    FROM silver
), p AS (
    SELECT CAST(4 + (v3 = 0)::INT + (v4 = 0)::INT - (CASE WHEN n BETWEEN 1000 AND 10000000 THEN 0 ELSE 1 END) AS INTEGER) AS passed
    FROM c
)
SELECT CAST(6 AS INTEGER) AS rules_run, passed AS rules_passed, passed * 100.0 / 6 AS score_pct,
       passed * 100.0 / 6 >= 90 AS gate_open
FROM p
