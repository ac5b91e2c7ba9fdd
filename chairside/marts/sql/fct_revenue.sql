-- Ticket totals, split by what was paid for.
SELECT transaction_id, checkout_date::DATE AS checkout_day, client_id, count(*) AS n_lines,
       ifnull(sum(amount_paid) FILTER (transaction_type = 'Services'), 0)::DECIMAL(18, 2) AS service_paid,
       ifnull(sum(amount_paid) FILTER (transaction_type = 'Service Add-on'), 0)::DECIMAL(18, 2) AS addon_paid,
       (ifnull(sum(amount_paid), 0) - service_paid - addon_paid)::DECIMAL(18, 2) AS other_paid,
       ifnull(sum(tax), 0)::DECIMAL(18, 2) AS tax,
       ifnull(sum(tip), 0)::DECIMAL(18, 2) AS tip,
       ifnull(sum(discount), 0)::DECIMAL(18, 2) AS discount
FROM raw_transactions
GROUP BY 1, 2, 3
