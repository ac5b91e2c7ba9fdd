-- Five deposit rules held against the kept and missed appointments.
-- uses: fct_appointments
WITH policies AS (
    SELECT unnest(['first_time_weekend', 'first_time', 'weekend', 'booked_over_30_days_ahead', 'everyone']) AS policy
), judged AS (
    SELECT policy, appointment_id, status = 'no-show' AS is_missed, if(is_missed, price, NULL) AS loss,
           CASE policy WHEN 'first_time_weekend' THEN tenure <> 'established' AND isodow(start_date) > 5
                       WHEN 'first_time' THEN tenure <> 'established'
                       WHEN 'weekend' THEN isodow(start_date) > 5
                       WHEN 'booked_over_30_days_ahead' THEN lead_days > 30
                       ELSE appointment_id IS NOT NULL END AS applies
    FROM policies LEFT JOIN fct_appointments ON status IN ('completed', 'no-show') AND start_date IS NOT NULL
)
SELECT policy, count(*) FILTER (applies) AS bookings, count(*) FILTER (applies AND is_missed) AS no_shows,
       ifnull(sum(loss) FILTER (applies), 0)::DECIMAL(18, 2) AS loss_covered,
       bookings / nullif(count(appointment_id), 0) AS booking_share, loss_covered / nullif(sum(loss), 0) AS loss_share
FROM judged
GROUP BY policy
