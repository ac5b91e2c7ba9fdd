-- The stylists and weeks that the forecast is judged on, with their count and that of a year earlier.
SELECT stylist_id, week_start, count(*) FILTER (start_at::DATE - week_start BETWEEN 0 AND 6) AS actual,
       count(*) FILTER (start_at::DATE - (week_start - 364) BETWEEN 0 AND 6) AS naive
FROM (SELECT *, DATE '2026-06-15' + unnest([0, 7, 14, 21, 28, 35]) AS week_start FROM appointments)
WHERE stylist_id IS NOT NULL AND start_at >= DATE '2022-01-03'
GROUP BY 1, 2
HAVING min(start_at) < DATE '2026-06-15'
