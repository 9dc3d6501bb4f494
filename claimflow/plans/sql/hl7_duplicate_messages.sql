SELECT control_id, count(DISTINCT path) AS files, list_sort(list(path)) AS paths,
       count(DISTINCT regexp_replace(regexp_replace(message, '(\r\n|\r|\n)$', ''), '\r\n|\r', chr(10), 'g')) = 1 AS identical
FROM hl7 WHERE control_id IS NOT NULL
GROUP BY control_id HAVING count(DISTINCT path) > 1
