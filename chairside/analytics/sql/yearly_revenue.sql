-- Takings per checkout year.
SELECT year(checkout_date) AS yr,
       round(sum(if(transaction_type IN ('Services', 'Service Add-on'), amount_paid, NULL)))::DECIMAL(18, 0)
           AS service_revenue,
       round(sum(amount_paid))::DECIMAL(18, 0) AS total_paid
FROM raw_transactions
GROUP BY ALL
