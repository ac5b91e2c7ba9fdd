-- Each consulted client's first real service from the day of the consultation on.
-- uses: service_lines
WITH consulted AS (
    SELECT client_id, min(visit_date)::DATE AS consulted_on
    FROM service_lines WHERE item ILIKE '%consultation%' GROUP BY ALL
)
SELECT client_id, consulted_on,
       min(visit_date::DATE) FILTER (
           visit_date::DATE >= consulted_on AND transaction_type = 'Services'
               AND (item ILIKE '%consultation%') IS NOT TRUE
       ) AS converted_on,
       converted_on - consulted_on AS days_to_convert
FROM consulted JOIN service_lines USING (client_id)
GROUP BY 1, 2
