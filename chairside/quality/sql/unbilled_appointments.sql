-- Completed appointments without a visit that day, each held against all the client's visits.
-- uses: client_visits
WITH done AS (
    SELECT appointment_id, client_id, stylist_id, service_name, price, start_at::DATE AS start_date
    FROM appointments WHERE status = 'completed' AND client_id IS NOT NULL AND start_at IS NOT NULL
), spare AS (
    SELECT v.client_id, visit_date
    FROM client_visits AS v ANTI JOIN done ON done.client_id = v.client_id AND start_date = visit_date
), unbilled AS (
    SELECT done.* FROM done ANTI JOIN client_visits AS v ON done.client_id = v.client_id AND start_date = visit_date
)
SELECT unbilled.*, visit_date AS possible_visit
FROM unbilled LEFT JOIN spare USING (client_id)
QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY abs(visit_date - start_date), visit_date DESC) = 1
