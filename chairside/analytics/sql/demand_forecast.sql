-- Each stylist's visits 364 days before each of the six weeks from 2026-08-03.
-- uses: client_visits
SELECT stylist_id, week_start, count(*) FILTER (visit_date - (week_start - 364) BETWEEN 0 AND 6) AS expected_visits
FROM (SELECT *, DATE '2026-08-03' + unnest([0, 7, 14, 21, 28, 35]) AS week_start FROM client_visits)
WHERE stylist_id IS NOT NULL
GROUP BY 1, 2
