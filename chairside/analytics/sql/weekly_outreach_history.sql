-- The outreach list rebuilt from scratch for every Monday, and compared with that of the Monday before.
-- uses: client_visits, visit_gaps
WITH mondays AS (SELECT unnest(generate_series(DATE '2022-01-03', DATE '2026-07-27', INTERVAL 7 DAY))::DATE
    AS week_start),
lists AS (
    SELECT week_start, client_id, round(sum(service_revenue)) AS revenue
    FROM client_visits NATURAL JOIN visit_gaps JOIN mondays ON visit_date <= week_start
    GROUP BY week_start, client_id
    HAVING count(*) >= 3 AND quantile_cont(gap_days, 0.5) BETWEEN 7 AND 120
       AND week_start - max(visit_date) > 1.5 * quantile_cont(gap_days, 0.5) AND week_start - max(visit_date) < 365
), compared AS (
    SELECT week_start, revenue, is_listed, was_listed
    FROM (SELECT *, true AS is_listed FROM lists)
    FULL JOIN (SELECT week_start + 7 AS week_start, client_id, true AS was_listed FROM lists)
        USING (week_start, client_id)
)
SELECT week_start, count(is_listed) AS clients_overdue, ifnull(sum(revenue), 0)::DECIMAL(18, 0) AS value_at_risk,
       count(is_listed) FILTER (was_listed IS NULL) AS entered, count(was_listed) FILTER (is_listed IS NULL) AS exited
FROM mondays LEFT JOIN compared USING (week_start)
GROUP BY week_start
