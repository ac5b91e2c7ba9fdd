-- The missed bookings of the cancellation report against those of the appointments.
WITH reported AS (
    SELECT DISTINCT client_id, appointment_date AS start_at, true AS in_report
    FROM raw_cancellations
    WHERE status IN ('cancelled', 'no-show')
), booked AS (
    SELECT DISTINCT client_id, start_at, true AS in_calendar FROM appointments WHERE status IN ('cancelled', 'no-show')
)
SELECT date_trunc('month', start_at)::DATE AS month, count(*) FILTER (in_report AND in_calendar) AS in_both,
       count(in_report) - in_both AS report_only, count(in_calendar) - in_both AS appointments_only,
       in_both / count(*) AS agreement
FROM reported FULL JOIN booked USING (client_id, start_at)
WHERE client_id IS NOT NULL AND start_at IS NOT NULL
GROUP BY 1
