, m AS (
    SELECT diagnosis_code, CAST(year(service_date) AS INTEGER) AS year, CAST(month(service_date) AS INTEGER) AS month,
           count(*) AS claims, sum(billed_amount) AS month_billed
    FROM silver WHERE diagnosis_code IS NOT NULL GROUP BY ALL
)
SELECT a.diagnosis_code, a.year, a.month, a.claims, a.month_billed,
       CAST(sum(b.claims) AS BIGINT) AS rolling_3m_claims, sum(b.month_billed) AS rolling_3m_billed
FROM m a JOIN m b
  ON a.diagnosis_code = b.diagnosis_code
 AND (b.year * 12 + b.month) BETWEEN (a.year * 12 + a.month - 2) AND (a.year * 12 + a.month)
GROUP BY a.diagnosis_code, a.year, a.month, a.claims, a.month_billed
