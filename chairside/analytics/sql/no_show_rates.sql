-- Cancellation and no-show rates of closed appointments along five dimensions.
-- uses: fct_appointments
WITH bucketed AS (
    SELECT f.status, unnest(['weekday', 'slot', 'lead', 'tenure', 'all']) AS dimension,
           unnest([
               isodow(start_at)::VARCHAR,
               CASE WHEN start_at::TIME < '12:00' THEN 'morning'
                    WHEN start_at::TIME < '17:00' THEN 'afternoon' ELSE 'evening' END,
               CASE WHEN lead_days IS NULL THEN 'unknown' WHEN lead_days >= 31 THEN '31+'
                    WHEN lead_days >= 8 THEN '8-30'
                    WHEN lead_days >= 2 THEN '2-7' ELSE '0-1' END,
               tenure,
               'all'
           ]) AS bucket
    FROM fct_appointments AS f JOIN appointments USING (appointment_id)
    WHERE start_at IS NOT NULL AND f.status IN ('completed', 'cancelled', 'no-show')
)
SELECT dimension, bucket, count(*) AS appointments, count(*) FILTER (status = 'cancelled') AS cancellations,
       count(*) FILTER (status = 'no-show') AS no_shows, cancellations / count(*) AS cancel_rate,
       no_shows / count(*) AS no_show_rate
FROM bucketed
GROUP BY 1, 2
