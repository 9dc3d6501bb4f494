, p AS (
    SELECT provider_npi, count(*) AS claims, CAST(sum(is_denied) AS BIGINT) AS denials
    FROM silver WHERE provider_npi IS NOT NULL GROUP BY provider_npi
), o AS (
    SELECT sum(denials) * 100.0 / sum(claims) AS overall_rate FROM p
)
SELECT provider_npi, claims, denials, denials * 100.0 / claims AS denial_rate, overall_rate,
       denials * 100.0 / claims - overall_rate AS excess_points,
       CASE WHEN overall_rate > 0 AND overall_rate < 100 THEN
         (denials - claims * overall_rate / 100) / sqrt(claims * overall_rate / 100 * (1 - overall_rate / 100))
       END AS z_score
FROM p, o
