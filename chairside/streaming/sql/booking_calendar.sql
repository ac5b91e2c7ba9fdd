-- Each stylist's open bookings per day from 2026-08-01 on, after all updates.
-- uses: merge_appointment_updates
SELECT stylist_id, start_at::DATE AS start_date, count(*) AS bookings,
       ifnull(sum(duration_min), 0)::BIGINT AS booked_minutes,
       ifnull(sum(price), 0)::DECIMAL(18, 2) AS booked_value
FROM merge_appointment_updates
WHERE status = 'booked' AND stylist_id IS NOT NULL AND start_at >= DATE '2026-08-01'
GROUP BY ALL
