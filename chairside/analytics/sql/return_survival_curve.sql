-- The Kaplan-Meier curve of the second visit on 2026-08-01, by the category of the first.
-- uses: next_visits
WITH clients AS (
    SELECT DISTINCT ON (client_id) primary_category,
           (visit_date + days_to_next::INT <= DATE '2026-08-01') IS TRUE AS is_back,
           if(is_back, days_to_next, DATE '2026-08-01' - visit_date) AS days
    FROM next_visits
    WHERE visit_date <= DATE '2026-08-01'
    ORDER BY visit_date
), steps AS (
    SELECT primary_category, day_no, count(*) FILTER (days >= day_no) AS at_risk,
           count(*) FILTER (is_back AND days = day_no) AS returned
    FROM (SELECT DISTINCT primary_category, days AS day_no FROM clients WHERE is_back)
    JOIN clients USING (primary_category)
    GROUP BY ALL
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY primary_category ORDER BY day_no) AS not_yet_returned
FROM steps
