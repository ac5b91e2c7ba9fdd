-- No-shows valued at the average sale of their service.
-- uses: client_visits
WITH missed AS (
    SELECT NOT EXISTS (FROM client_visits AS v
        WHERE v.client_id = c.client_id AND v.visit_date < c.appointment_date::DATE)
               AS first_time,
           isodow(appointment_date) > 5 AS weekend,
           (SELECT avg(avg_sale) FROM raw_services AS s WHERE s.service_name = c.service_name) AS worth
    FROM raw_cancellations AS c
    WHERE status = 'no-show' AND appointment_date IS NOT NULL
)
SELECT first_time, weekend, count(*) AS no_shows, count(*) - count(worth) AS unpriced,
       ifnull(fsum(worth), 0) AS lost_revenue
FROM missed
GROUP BY ALL
