-- Clients who fall due from 2026-08-01 on and have no open booking.
-- uses: next_visits, service_cycles
SELECT client_id, visit_date AS last_visit, primary_category, visit_date + ceil(median_days_to_next)::INT AS due_date
FROM next_visits AS v JOIN service_cycles USING (primary_category)
WHERE days_to_next IS NULL AND due_date >= DATE '2026-08-01'
  AND NOT EXISTS (FROM appointments AS a
      WHERE a.client_id = v.client_id AND status = 'booked' AND start_at >= DATE '2026-08-01')
