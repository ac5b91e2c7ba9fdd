-- The stylist dimension without its public label, whose assignment is arbitrary.
WITH ids AS (
    SELECT stylist_id FROM raw_transactions
    UNION SELECT stylist_id FROM appointments
    UNION SELECT requested_stylist_id FROM appointments
)
SELECT stylist_id, min(checkout_date)::DATE AS first_sale, max(checkout_date)::DATE AS last_sale,
       count(DISTINCT client_id) AS clients_served,
       (SELECT count(*) FROM appointments WHERE appointments.stylist_id = ids.stylist_id) AS appointments
FROM ids LEFT JOIN raw_transactions USING (stylist_id)
WHERE stylist_id IS NOT NULL
GROUP BY ids.stylist_id
