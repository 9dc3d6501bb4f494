, counts AS (
    SELECT (SELECT count(*) FROM claim_records WHERE resource_type = 'Claim') AS bronze,
           (SELECT count(*) FROM silver) AS silver_rows,
           (SELECT count(*) FROM (SELECT DISTINCT date_trunc('month', service_date), diagnosis_code, diagnosis_description,
                                  provider_name, insurance_plan, claim_status FROM silver)) AS cs,
           (SELECT count(*) FROM (SELECT DISTINCT provider_name, provider_npi FROM silver)) AS ps,
           (SELECT count(*) FROM (SELECT DISTINCT year(service_date), month(service_date), diagnosis_code,
                                  diagnosis_description FROM silver)) AS dt
)
SELECT 'bronze' AS layer, bronze AS row_count, CAST(NULL AS DOUBLE) AS removed_pct FROM counts
UNION ALL SELECT 'silver', silver_rows,
    CAST(round(CAST(CAST((bronze - silver_rows) * 100.0 / bronze AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) FROM counts
UNION ALL SELECT 'claims_summary', cs, NULL FROM counts
UNION ALL SELECT 'provider_scorecard', ps, NULL FROM counts
UNION ALL SELECT 'diagnosis_trends', dt, NULL FROM counts
