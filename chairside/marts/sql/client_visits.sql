-- One visit per client and day, credited to the stylist of the dearest line.
-- uses: service_lines
SELECT client_id, visit_date::DATE AS visit_date,
       first(stylist_id ORDER BY price DESC, stylist_id DESC)
           FILTER (stylist_id IS NOT NULL AND price IS NOT NULL) AS stylist_id,
       count(*) AS n_services,
       sum(price)::DECIMAL(18, 2) AS service_revenue,
       sum(tip)::DECIMAL(18, 2) AS tips,
       sum(amount_paid)::DECIMAL(18, 2) AS total_paid,
       max(source) AS source
FROM service_lines
GROUP BY ALL
