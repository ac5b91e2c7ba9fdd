-- The size of each built table, and the verdict on the build.
-- uses: validate_build, service_cycles
WITH tables (table_name, n_rows, n_clients, revenue) AS (
    SELECT 'fct_visits', count(*), count(DISTINCT client_id), sum(service_revenue) FROM client_visits
    UNION ALL SELECT 'mart_client_retention', count(*), count(DISTINCT client_id), sum(lifetime_revenue)
        FROM client_retention
    UNION ALL SELECT 'mart_outreach', count(*), count(DISTINCT client_id), sum(lifetime_revenue)::DECIMAL(18, 2)
        FROM overdue_regulars
    UNION ALL SELECT 'fct_visit_category', count(*), count(DISTINCT client_id), sum(revenue) FROM visit_categories
    UNION ALL SELECT 'mart_service_cycles', count(*), NULL, NULL FROM service_cycles
)
SELECT table_name, n_rows, n_clients, revenue::DECIMAL(18, 2) AS revenue,
       (SELECT count(*) FROM validate_build WHERE NOT passed) AS checks_failed,
       (SELECT bool_and(passed) FROM validate_build) AS usable
FROM tables
