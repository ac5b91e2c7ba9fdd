-- Each visit with the latest earlier visit of its client.
-- uses: client_visits
SELECT visit.client_id, visit.visit_date, earlier.visit_date AS prev_visit,
       visit.visit_date - earlier.visit_date AS gap_days
FROM client_visits AS visit
ASOF LEFT JOIN client_visits AS earlier ON visit.client_id = earlier.client_id AND visit.visit_date > earlier.visit_date
