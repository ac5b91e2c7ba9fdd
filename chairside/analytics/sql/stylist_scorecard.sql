-- The headline figures of each stylist on 2026-08-01.
-- uses: request_rate, stylist_retention, rebook_at_checkout, stylist_productivity, overdue_regulars
SELECT stylist_id, ifnull(requests.appointments, 0) AS appointments, requests.request_rate, return_rate, rebook_rate,
       (SELECT max(stylist_revenue_per_hour) FROM stylist_productivity AS p WHERE p.stylist_id = ids.stylist_id)
           AS revenue_per_hour,
       (SELECT count(*) FROM overdue_regulars WHERE last_stylist = ids.stylist_id) AS overdue_clients
FROM (SELECT stylist_id FROM appointments UNION SELECT stylist_id FROM client_visits) AS ids
LEFT JOIN request_rate AS requests USING (stylist_id)
LEFT JOIN stylist_retention USING (stylist_id)
LEFT JOIN rebook_at_checkout USING (stylist_id)
WHERE stylist_id IS NOT NULL
