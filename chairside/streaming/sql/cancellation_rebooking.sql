-- Each missed booking with the client's first booking in the two weeks after it.
SELECT c.client_id, appointment_date, status_changed_date, min(booked_at) AS rebooked_at
FROM raw_cancellations AS c
LEFT JOIN appointments AS a
    ON a.client_id = c.client_id AND booked_at > status_changed_date
        AND booked_at <= status_changed_date + INTERVAL 14 DAY
WHERE c.status IN ('cancelled', 'no-show')
  AND c.client_id IS NOT NULL AND appointment_date IS NOT NULL AND status_changed_date IS NOT NULL
GROUP BY ALL
