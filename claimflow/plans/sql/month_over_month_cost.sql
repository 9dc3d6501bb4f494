, m AS (
    SELECT diagnosis_code, CAST(year(service_date) AS INTEGER) AS year, CAST(month(service_date) AS INTEGER) AS month,
           sum(billed_amount) AS total_cost
    FROM silver WHERE diagnosis_code IS NOT NULL GROUP BY ALL
)
SELECT a.diagnosis_code, a.year, a.month, a.total_cost, b.total_cost AS prev_cost,
       CASE WHEN b.total_cost IS NOT NULL AND b.total_cost <> 0
            THEN (a.total_cost - b.total_cost) / b.total_cost * 100 END AS change_pct
FROM m a LEFT JOIN m b
  ON a.diagnosis_code = b.diagnosis_code AND b.year * 12 + b.month = a.year * 12 + a.month - 1
