-- Revenue per booked hour of each service.
SELECT service_name, count(*) AS appointments, sum(price)::DECIMAL(18, 2) AS revenue,
       sum(duration_min) / 60 AS booked_hours, revenue / booked_hours AS revenue_per_hour
FROM appointments
WHERE status = 'completed' AND service_name IS NOT NULL AND price IS NOT NULL AND duration_min > 0
GROUP BY service_name
