SELECT provider_npi, procedure_code, count(*) AS claims, sum(billed_amount) AS total_billed,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY provider_npi) AS share_pct
FROM silver WHERE provider_npi IS NOT NULL
GROUP BY provider_npi, procedure_code
