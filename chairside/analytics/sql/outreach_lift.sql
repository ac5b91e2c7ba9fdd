-- Every Monday's outreach list rebuilt from scratch, with each contacted client held against their peers.
-- uses: visit_gaps
WITH mondays AS (SELECT unnest(generate_series(DATE '2022-01-03', DATE '2026-06-01', INTERVAL 7 DAY))::DATE
    AS week_start),
lists AS (
    SELECT week_start, client_id, max(visit_date) AS last_visit, quantile_cont(gap_days, 0.5) AS gap
    FROM visit_gaps JOIN mondays ON visit_date <= week_start
    GROUP BY week_start, client_id
    HAVING count(*) >= 3 AND gap BETWEEN 7 AND 120
       AND week_start - last_visit > 1.5 * gap AND week_start - last_visit < 365
), judged AS (
    SELECT week_start, floor((week_start - last_visit) / gap) AS cycles,
           ifnull((SELECT min(contacted_at::DATE) FROM outreach_contacts AS c
                   WHERE c.client_id = lists.client_id AND contacted_at::DATE > last_visit) - week_start, 7) AS wait,
           EXISTS (FROM visit_gaps AS v
                   WHERE v.client_id = lists.client_id AND visit_date - week_start BETWEEN 1 AND 56) AS came
    FROM lists
), compared AS (
    SELECT *, avg(came::INT) FILTER (wait > 6) OVER (PARTITION BY week_start, cycles) AS peer_rate
    FROM judged WHERE wait >= 0
)
SELECT week_start, count(*) FILTER (wait <= 6) AS contacted, count(*) FILTER (wait <= 6 AND came) AS contacted_returned,
       count(*) FILTER (wait > 6) AS left_alone, count(*) FILTER (wait > 6 AND came) AS left_alone_returned,
       count(peer_rate) FILTER (wait <= 6) AS matched, count(peer_rate) FILTER (wait <= 6 AND came) AS matched_returned,
       ifnull(sum(peer_rate) FILTER (wait <= 6), 0) AS expected_returned,
       matched_returned / nullif(expected_returned, 0) AS lift
FROM mondays LEFT JOIN compared USING (week_start)
GROUP BY week_start
