-- The ten most frequent visitors. A year is 1461/4 days, which keeps the rounding in whole numbers.
-- uses: client_retention
SELECT client_id, n_visits AS visits, first_visit, last_visit,
       ((5 * 1461 * n_visits + (last_visit - first_visit)) // nullif(2 * (last_visit - first_visit), 0)) / 10
           AS visits_per_year,
       (SELECT count(*) FROM identity_map WHERE entity = 'client') AS mapped_clients,
       (SELECT count(*) FROM raw_customers) AS customer_rows
FROM client_retention
ORDER BY n_visits DESC, client_id
LIMIT 10
