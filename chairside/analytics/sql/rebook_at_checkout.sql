-- Visits on whose day the client booked for a later day, per stylist.
-- uses: client_visits
WITH judged AS (
    SELECT stylist_id, EXISTS (
        FROM appointments AS a
        WHERE a.client_id = v.client_id AND a.booked_at::DATE = v.visit_date AND a.start_at::DATE > v.visit_date
    ) AS is_rebooked
    FROM client_visits AS v
    WHERE stylist_id IS NOT NULL
)
SELECT stylist_id, count(*) AS visits, count(*) FILTER (is_rebooked) AS rebooked, rebooked / visits AS rebook_rate
FROM judged
GROUP BY stylist_id
