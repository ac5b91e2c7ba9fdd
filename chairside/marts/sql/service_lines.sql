-- Service and add-on lines of known clients.
SELECT client_id, stylist_id, ifnull(appointment_date, checkout_date) AS visit_date, checkout_date,
       item, transaction_type, source, price, tip, discount, amount_paid
FROM raw_transactions
WHERE client_id IS NOT NULL AND transaction_type IN ('Services', 'Service Add-on')
