-- The appointments that the no-show model is judged on, with their true outcome.
SELECT appointment_id, (status = 'no-show')::BIGINT AS no_show
FROM appointments
WHERE status IN ('completed', 'no-show') AND start_at >= DATE '2025-08-01'
