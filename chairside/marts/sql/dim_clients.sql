-- Every client of the customer file, the sale lines or the appointments.
-- uses: client_retention
WITH ids AS (
    SELECT client_id FROM raw_customers UNION SELECT client_id FROM raw_transactions UNION SELECT client_id
    FROM appointments
), on_file AS (
    SELECT client_id, count(*) AS customer_rows, min(customer_since) AS customer_since,
           if(count(DISTINCT gender) = 1, max(gender), NULL) AS gender,
           if(count(DISTINCT online_booking) = 1, max(online_booking), NULL) AS online_booking
    FROM raw_customers
    GROUP BY client_id
)
SELECT client_id, ifnull(customer_rows, 0) AS customer_rows, customer_since, gender, online_booking,
       ifnull(n_visits, 0) AS n_visits, first_visit, last_visit
FROM ids LEFT JOIN on_file USING (client_id) LEFT JOIN client_retention USING (client_id)
WHERE client_id IS NOT NULL
