, c AS (
    SELECT count(*) AS patients,
        count(*) FILTER (WHERE family_name IS NOT NULL AND family_name <> '') AS f1,
        count(*) FILTER (WHERE given_names IS NOT NULL AND len(given_names) > 0) AS f2,
        count(*) FILTER (WHERE gender IS NOT NULL AND gender <> '') AS f3,
        count(*) FILTER (WHERE birth_date IS NOT NULL AND birth_date <> '') AS f4,
        count(*) FILTER (WHERE city IS NOT NULL AND city <> '') AS f5,
        count(*) FILTER (WHERE postal_code IS NOT NULL AND postal_code <> '') AS f6,
        count(*) FILTER (WHERE country IS NOT NULL AND country <> '') AS f7,
        count(*) FILTER (WHERE phone IS NOT NULL AND phone <> '') AS f8,
        count(*) FILTER (WHERE regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND try_strptime(birth_date, '%Y-%m-%d') IS NOT NULL) AS full_dates
    FROM patients_current
), u AS (
    SELECT 'family_name' AS field, patients, f1 AS filled, NULL::BIGINT AS full_dates FROM c
    UNION ALL SELECT 'given_names', patients, f2, NULL FROM c
    UNION ALL SELECT 'gender', patients, f3, NULL FROM c
    UNION ALL SELECT 'birth_date', patients, f4, full_dates FROM c
    UNION ALL SELECT 'city', patients, f5, NULL FROM c
    UNION ALL SELECT 'postal_code', patients, f6, NULL FROM c
    UNION ALL SELECT 'country', patients, f7, NULL FROM c
    UNION ALL SELECT 'phone', patients, f8, NULL FROM c
)
SELECT field, patients, filled,
       CAST(round(CAST(CAST(filled * 100.0 / patients AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS filled_pct,
       full_dates
FROM u
