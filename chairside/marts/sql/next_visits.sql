-- Each categorized visit with the days until its client's next visit.
-- uses: visit_categories
SELECT visit.*, later.visit_date - visit.visit_date AS days_to_next
FROM visit_categories AS visit
ASOF LEFT JOIN visit_categories AS later ON visit.client_id = later.client_id AND visit.visit_date < later.visit_date
