-- What followed each redirected appointment that is 90 days old on 2026-08-01.
WITH followed AS (
    SELECT DISTINCT ON (c.appointment_id) c.requested_stylist_id, f.appointment_id IS NULL AS has_lapsed,
           (f.stylist_id = c.requested_stylist_id) IS TRUE AS has_waited
    FROM appointments AS c
    LEFT JOIN appointments AS f ON f.client_id = c.client_id AND f.status = 'completed'
        AND f.start_at >= c.start_at AND f.start_at::DATE - c.start_at::DATE <= 90
    WHERE c.client_id IS NOT NULL AND c.stylist_id <> c.requested_stylist_id AND c.start_at::DATE <= DATE '2026-05-03'
    ORDER BY f.start_at, has_waited DESC
)
SELECT requested_stylist_id, count(*) AS cases, count(*) FILTER (has_waited) AS waited,
       count(*) FILTER (NOT has_waited AND NOT has_lapsed) AS saw_another, count(*) FILTER (has_lapsed) AS lapsed
FROM followed
GROUP BY requested_stylist_id
