SELECT year, month, count(*) AS claims,
       count(*) FILTER (WHERE lag <= 1) AS lag_0_1,
       count(*) FILTER (WHERE lag BETWEEN 2 AND 7) AS lag_2_7,
       count(*) FILTER (WHERE lag BETWEEN 8 AND 30) AS lag_8_30,
       count(*) FILTER (WHERE lag BETWEEN 31 AND 90) AS lag_31_90,
       count(*) FILTER (WHERE lag > 90) AS lag_over_90,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (
    SELECT CAST(year(service_date) AS INTEGER) AS year, CAST(month(service_date) AS INTEGER) AS month,
           CAST(ingested_at AS DATE) - service_date AS lag
    FROM silver
) GROUP BY year, month
