-- Booked against available minutes, counting every minute and every day one by one.
WITH worked AS (
    SELECT stylist_id, date_trunc('minute', start_at) AS start_at, duration_min
    FROM appointments
    WHERE status = 'completed' AND stylist_id IS NOT NULL AND start_at IS NOT NULL AND duration_min BETWEEN 1 AND 1440
), booked AS (
    SELECT stylist_id, isodow(moment) AS iso_weekday, hour(moment) AS hour_of_day, count(*) AS n_minutes
    FROM (SELECT stylist_id, start_at + to_minutes(unnest(range(duration_min))) AS moment FROM worked)
    GROUP BY ALL
), weekdays AS (
    SELECT isodow(day) AS iso_weekday, count(*) AS n_days
    FROM (SELECT unnest(generate_series(min(start_at)::DATE, max(start_at)::DATE, INTERVAL 1 DAY)) AS day FROM worked)
    GROUP BY ALL
)
SELECT stylist_id, iso_weekday, hour_of_day,
       greatest(ifnull(max(available_min), 0), 0) * ifnull(max(n_days), 0) AS available_minutes,
       ifnull(max(n_minutes), 0) AS booked_minutes, booked_minutes / nullif(available_minutes, 0) AS utilization
FROM stylist_schedule LEFT JOIN weekdays USING (iso_weekday)
LEFT JOIN booked USING (stylist_id, iso_weekday, hour_of_day)
GROUP BY 1, 2, 3
