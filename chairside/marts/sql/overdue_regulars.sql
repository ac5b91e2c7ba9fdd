-- Regulars past their personal cycle on 2026-08-01. The ratio is rounded in whole numbers, so halves are exact.
-- uses: client_retention
WITH measured AS (SELECT *, (2 * typical_gap_days)::BIGINT AS gap_half_days FROM client_retention)
SELECT client_id, last_stylist, n_visits, last_visit, days_since_last, typical_gap_days,
       ((40 * days_since_last + gap_half_days) // (2 * gap_half_days)) / 10 AS gap_ratio,
       round(lifetime_revenue)::DECIMAL(18, 0) AS lifetime_revenue
FROM measured
WHERE n_visits >= 3 AND gap_half_days BETWEEN 2 * 7 AND 2 * 120
  AND 4 * days_since_last > 3 * gap_half_days AND days_since_last < 365
