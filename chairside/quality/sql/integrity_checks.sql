-- The violations of each standing integrity rule.
WITH rules (check_name, violations) AS (
    SELECT 'duplicate_lines',
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM raw_transactions))
    FROM raw_transactions
    UNION ALL SELECT 'duplicate_customers', count(client_id) - count(DISTINCT client_id) FROM raw_customers
    UNION ALL SELECT 'appointment_status', count(*) FROM appointments
        WHERE (status IN ('completed', 'cancelled', 'no-show', 'booked')) IS NOT TRUE
    UNION ALL SELECT 'cancellation_status', count(*)
        FROM raw_cancellations WHERE (status IN ('cancelled', 'no-show')) IS NOT TRUE
    UNION ALL SELECT 'transaction_client', count(client_id)
        FROM raw_transactions ANTI JOIN raw_customers USING (client_id)
    UNION ALL SELECT 'transaction_stylist', count(stylist_id)
        FROM raw_transactions ANTI JOIN identity_map ON pseudo_id = stylist_id AND entity = 'stylist'
    UNION ALL SELECT 'cancellation_service', count(service_name)
        FROM raw_cancellations ANTI JOIN raw_services USING (service_name)
)
SELECT *, violations = 0 AS passed FROM rules
