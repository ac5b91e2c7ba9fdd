-- Each stylist's service mix and revenue per booked hour.
SELECT stylist_id, service_name, count(*) AS appointments, sum(price)::DECIMAL(18, 2) AS revenue,
       sum(duration_min) / 60 AS booked_hours, sum(price) / nullif(sum(sum(price)) OVER stylist, 0) AS revenue_share,
       60 * sum(sum(price)) OVER stylist / sum(sum(duration_min)) OVER stylist AS stylist_revenue_per_hour
FROM appointments
WHERE status = 'completed' AND stylist_id IS NOT NULL AND service_name IS NOT NULL AND price IS NOT NULL
    AND duration_min > 0
GROUP BY 1, 2
WINDOW stylist AS (PARTITION BY stylist_id)
