-- Whether each client had a visit 1 to 90 days after their first.
-- uses: client_retention, client_visits
SELECT client_id, first_visit,
       (EXISTS (FROM client_visits AS v
           WHERE v.client_id = c.client_id AND v.visit_date - c.first_visit BETWEEN 1 AND 90))::BIGINT
           AS returned_90d
FROM client_retention AS c
