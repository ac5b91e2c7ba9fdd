-- Each client's rhythm, revenue and absence on 2026-08-01.
-- uses: client_visits, visit_gaps
SELECT client_id, count(*) AS n_visits, min(visit_date) AS first_visit, max(visit_date) AS last_visit,
       DATE '2026-08-01' - max(visit_date) AS days_since_last,
       quantile_cont(gap_days, 0.5)::DOUBLE AS typical_gap_days,
       sum(service_revenue)::DECIMAL(18, 2) AS lifetime_revenue,
       first(stylist_id ORDER BY visit_date DESC) FILTER (stylist_id IS NOT NULL) AS last_stylist
FROM client_visits NATURAL JOIN visit_gaps
GROUP BY client_id
