-- The outreach list on 2026-08-01, worked out from sale lines whose client is replaced by their variant group.
-- uses: name_variant_groups, service_lines, overdue_regulars
WITH visits AS (
    SELECT ifnull(group_id, client_id) AS client_id, visit_date::DATE AS day, sum(price) AS revenue,
           first(stylist_id ORDER BY price DESC, stylist_id DESC)
               FILTER (stylist_id IS NOT NULL AND price IS NOT NULL) AS stylist_id
    FROM service_lines LEFT JOIN name_variant_groups USING (client_id)
    GROUP BY 1, 2
), clients AS (
    SELECT client_id, first(stylist_id ORDER BY day DESC) FILTER (stylist_id IS NOT NULL) AS last_stylist,
           count(*) AS n_visits, max(day) AS last_visit, DATE '2026-08-01' - max(day) AS away,
           (2 * quantile_cont(gap, 0.5))::BIGINT AS gap_half_days, sum(revenue) AS revenue
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY client_id ORDER BY day) AS gap FROM visits)
    GROUP BY client_id
)
SELECT client_id, last_stylist, n_visits, last_visit, away AS days_since_last, gap_half_days / 2 AS typical_gap_days,
       ((40 * away + gap_half_days) // (2 * gap_half_days)) / 10 AS gap_ratio,
       round(revenue)::DECIMAL(18, 0) AS lifetime_revenue, ifnull(group_size, 1) AS merged_ids,
       client_id IN (SELECT ifnull(group_id, client_id)
           FROM overdue_regulars LEFT JOIN name_variant_groups USING (client_id))
           AS listed_before
FROM clients LEFT JOIN name_variant_groups USING (client_id)
WHERE n_visits >= 3 AND gap_half_days BETWEEN 2 * 7 AND 2 * 120 AND 4 * away > 3 * gap_half_days AND away < 365
