, timed AS (
    SELECT claim_id, service_date, ingested_at FROM valid_claims WHERE ingested_at IS NOT NULL
), first_v AS (
    SELECT claim_id, min(service_date) AS first_service_date, min(ingested_at) AS first_ingested_at
    FROM timed t
    WHERE ingested_at = (SELECT min(ingested_at) FROM timed t2 WHERE t2.claim_id = t.claim_id)
    GROUP BY claim_id
    HAVING count(DISTINCT service_date) = 1
)
SELECT f.claim_id, f.first_service_date, s.service_date AS current_service_date, f.first_ingested_at,
       s.ingested_at AS current_ingested_at
FROM first_v f JOIN silver s USING (claim_id)
WHERE date_trunc('month', f.first_service_date) <> date_trunc('month', s.service_date)
