-- The named outreach list on 2026-08-01 from the exports alone, or nothing if the build fails a check.
-- uses: ingest_transactions, build_identity_map
WITH visits AS (
    SELECT client_id, ifnull(appointment_date, checkout_date)::DATE AS day, sum(price) AS revenue,
           first(stylist_id ORDER BY price DESC, stylist_id DESC)
               FILTER (stylist_id IS NOT NULL AND price IS NOT NULL) AS stylist_id
    FROM ingest_transactions
    WHERE client_id IS NOT NULL AND transaction_type IN ('Services', 'Service Add-on')
    GROUP BY 1, 2
), clients AS (
    SELECT client_id, first(stylist_id ORDER BY day DESC) FILTER (stylist_id IS NOT NULL) AS last_stylist,
           count(*) AS n_visits, max(day) AS last_visit, DATE '2026-08-01' - max(day) AS away,
           (2 * quantile_cont(gap, 0.5))::BIGINT AS gap_half_days, sum(revenue) AS revenue
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM visits)
    GROUP BY client_id
), names AS (
    SELECT pseudo_id, array_to_string([
        if(regexp_matches(name_key[i - 1], '\pL'), lower(name_key[i]), upper(name_key[i]))
            FOR i IN range(1, length(name_key) + 1)
    ], '') AS name
    FROM build_identity_map
)
SELECT client_id, last_stylist, n_visits, last_visit, away AS days_since_last, gap_half_days / 2 AS typical_gap_days,
       ((40 * away + gap_half_days) // (2 * gap_half_days)) / 10 AS gap_ratio,
       round(revenue)::DECIMAL(18, 0) AS lifetime_revenue, client.name AS client_name, stylist.name AS stylist_name
FROM clients
LEFT JOIN names AS client ON client.pseudo_id = client_id
LEFT JOIN names AS stylist ON stylist.pseudo_id = last_stylist
WHERE n_visits >= 3 AND gap_half_days BETWEEN 2 * 7 AND 2 * 120 AND 4 * away > 3 * gap_half_days AND away < 365
  AND (SELECT sum(amount_paid) >= 1 AND count(*) > (SELECT count(*) FROM visits) FROM ingest_transactions)
