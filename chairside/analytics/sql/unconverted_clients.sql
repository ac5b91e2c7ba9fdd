-- Clients with a single visit, and those of them who spent under 20.
-- uses: client_retention
SELECT count(*) AS one_visit_clients, count(*) FILTER (lifetime_revenue < 20) AS never_bought_service
FROM client_retention
WHERE n_visits = 1
