-- Each appointment with its lead time, stylist request and client tenure.
-- uses: client_visits
SELECT appointment_id, client_id, stylist_id, service_name, status, duration_min, price, start_at::DATE AS start_date,
       if(start_at::DATE >= booked_at::DATE, start_at::DATE - booked_at::DATE, NULL) AS lead_days,
       (requested_stylist_id = stylist_id) IS TRUE AS was_requested,
       CASE WHEN client_id IS NULL OR start_at IS NULL THEN 'unknown'
            WHEN EXISTS (FROM client_visits AS v WHERE v.client_id = a.client_id AND v.visit_date < a.start_at::DATE)
                THEN 'established'
            ELSE 'first_time' END AS tenure
FROM appointments AS a
