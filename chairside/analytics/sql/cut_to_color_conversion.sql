-- Clients whose first visit was a cut, and their move to color.
-- uses: visit_categories
WITH clients AS (
    SELECT client_id, min(visit_date) AS first_visit,
           min(visit_date) FILTER (primary_category = 'color') AS converted_on
    FROM visit_categories
    GROUP BY client_id
    HAVING arg_min(primary_category, visit_date) = 'cut'
), counts AS (
    SELECT year(first_visit) AS cohort_year, count(*) AS cut_clients, count(converted_on) AS converted,
           quantile_cont(converted_on - first_visit, 0.5)::DOUBLE AS median_days_to_color
    FROM clients
    GROUP BY ALL
), spend AS (
    SELECT year(first_visit) AS cohort_year, avg(revenue) FILTER (visit_date < converted_on) AS spend_before,
           avg(revenue) FILTER (visit_date >= converted_on) AS spend_after
    FROM clients JOIN visit_categories USING (client_id)
    GROUP BY ALL
)
SELECT * FROM counts JOIN spend USING (cohort_year)
