-- The share of each stylist's appointments for which they were asked.
SELECT stylist_id, count(*) AS appointments, count(*) FILTER (requested_stylist_id = stylist_id) AS requested,
       requested / count(*) AS request_rate
FROM appointments
WHERE stylist_id IS NOT NULL
GROUP BY stylist_id
