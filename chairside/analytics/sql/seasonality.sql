-- Monthly visits before 2026-08-01 as trend, month-of-year effect and remainder.
-- uses: client_visits
WITH counted AS (
    SELECT date_trunc('month', visit_date)::DATE AS month, count(*) AS n
    FROM client_visits WHERE visit_date < DATE '2026-08-01' GROUP BY ALL
), months AS (
    SELECT month, ifnull(n, 0) AS visits
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM counted)
    LEFT JOIN counted USING (month)
), trends AS (
    SELECT this.month, this.visits,
           if(count(*) = 13, sum(near.visits / if(abs(date_diff('month', this.month, near.month)) = 6, 2, 1)) / 12,
               NULL) AS level
    FROM months AS this JOIN months AS near ON abs(date_diff('month', this.month, near.month)) <= 6
    GROUP BY 1, 2
)
SELECT month, visits, round(level, 6) AS trend, round(effect, 6) AS seasonal,
       round(visits - level - effect, 6) AS remainder
FROM (SELECT *, avg(visits - level) OVER (PARTITION BY month(month)) AS effect FROM trends)
