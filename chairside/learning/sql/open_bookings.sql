-- The bookings that are open on 2026-08-01, which the no-show model is applied to.
SELECT appointment_id FROM appointments WHERE status = 'booked' AND start_at >= DATE '2026-08-01'
