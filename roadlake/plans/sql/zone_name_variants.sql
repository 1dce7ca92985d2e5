WITH {{decoded_messages}},
k AS (
  SELECT zone, regexp_replace(trim(lower(nfc_normalize(zone)), ' 	
'), '\s+', ' ', 'g') AS zone_key FROM accepted
)
SELECT zone_key, list_sort(list(DISTINCT zone)) AS spellings, count(*) AS readings
FROM k GROUP BY zone_key HAVING count(DISTINCT zone) > 1
