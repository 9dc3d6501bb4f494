SELECT provider_npi, count(DISTINCT provider_name) AS raw_names,
       count(DISTINCT upper(regexp_replace(trim(provider_name), '\s+', ' ', 'g'))) AS normal_names,
       list_sort(list(DISTINCT provider_name)) AS names, count(*) AS claims
FROM claim_records
WHERE provider_npi IS NOT NULL AND provider_name IS NOT NULL
GROUP BY provider_npi
HAVING count(DISTINCT provider_name) > 1
