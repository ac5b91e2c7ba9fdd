-- Each visit's most telling service category and its revenue.
-- uses: service_lines
SELECT client_id, visit_date::DATE AS visit_date,
       CASE WHEN bool_or(item ILIKE '%keratin%') THEN 'keratin'
            WHEN bool_or(item ILIKE '%color%' OR item ILIKE '%highlight%') THEN 'color'
            WHEN bool_or(item ILIKE '%cut%') THEN 'cut'
            WHEN bool_or(item ILIKE '%consultation%') THEN 'consultation'
            ELSE 'other' END AS primary_category,
       sum(price)::DECIMAL(18, 2) AS revenue
FROM service_lines
GROUP BY 1, 2
