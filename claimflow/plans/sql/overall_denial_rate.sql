SELECT count(*) AS total_rows, count(*) FILTER (WHERE is_denied = 1) AS denied_rows,
       CASE WHEN count(*) > 0 THEN
         CAST(round(CAST(CAST(count(*) FILTER (WHERE is_denied = 1) * 100.0 / count(*) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)
       END AS denial_rate_pct
FROM silver
