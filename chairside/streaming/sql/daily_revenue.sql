-- Takings per checkout day, without resent lines.
-- uses: deduplicate_exports
SELECT checkout_date::DATE AS checkout_day, count(*) AS n_lines,
       ifnull(sum(amount_paid), 0)::DECIMAL(18, 2) AS total_paid,
       ifnull(sum(tip), 0)::DECIMAL(18, 2) AS tips,
       ifnull(sum(amount_paid) FILTER (transaction_type IN ('Services', 'Service Add-on')), 0)::DECIMAL(18, 2)
           AS service_paid
FROM deduplicate_exports
GROUP BY ALL
