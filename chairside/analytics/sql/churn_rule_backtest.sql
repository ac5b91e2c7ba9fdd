-- Two churn flags set on 2025-08-01 and judged by the year that followed.
-- uses: visit_gaps
WITH clients AS (
    SELECT DATE '2025-08-01' - max(visit_date) AS away, quantile_cont(gap_days, 0.5) AS gap,
           client_id NOT IN (SELECT client_id
               FROM visit_gaps WHERE visit_date BETWEEN DATE '2025-08-02' AND DATE '2026-08-01')
               AS has_lapsed
    FROM visit_gaps
    WHERE visit_date <= DATE '2025-08-01'
    GROUP BY client_id
    HAVING count(*) >= 3
), judged AS (
    SELECT rule_name, has_lapsed, away > if(rule_name = 'personal_cycle', 1.5 * gap, 90) AS is_flagged
    FROM (VALUES ('personal_cycle'), ('flat_90_days')) AS rules (rule_name) LEFT JOIN clients ON true
)
SELECT rule_name, count(has_lapsed) AS clients, count(*) FILTER (has_lapsed) AS lapsed,
       count(*) FILTER (is_flagged) AS flagged, count(*) FILTER (is_flagged AND has_lapsed) AS flagged_lapsed,
       flagged_lapsed / nullif(flagged, 0) AS flag_precision, flagged_lapsed / nullif(lapsed, 0) AS flag_recall
FROM judged
GROUP BY rule_name
