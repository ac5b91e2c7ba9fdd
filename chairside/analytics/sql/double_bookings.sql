-- Every appointment spelled out minute by minute; runs of minutes that are covered twice or more.
WITH covered AS (
    SELECT stylist_id, appointment_id, date_trunc('minute', start_at) + to_minutes(unnest(range(duration_min))) AS moment
    FROM appointments
    WHERE status = 'completed' AND stylist_id IS NOT NULL AND start_at IS NOT NULL AND duration_min BETWEEN 1 AND 1440
), doubled AS (
    SELECT stylist_id, moment, count(*) AS depth,
           moment - to_minutes(row_number() OVER (PARTITION BY stylist_id ORDER BY moment)) AS stretch
    FROM covered GROUP BY stylist_id, moment HAVING count(*) > 1
)
SELECT stylist_id, min(moment) AS overlap_start, max(moment) + INTERVAL 1 MINUTE AS overlap_end,
       count(DISTINCT moment) AS overlap_minutes, count(DISTINCT appointment_id) AS appointments,
       max(depth) AS peak, count(*) - count(DISTINCT moment) AS excess_minutes
FROM doubled JOIN covered USING (stylist_id, moment)
GROUP BY stylist_id, stretch
