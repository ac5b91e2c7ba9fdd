-- The days from booking to start, per month of the start.
SELECT date_trunc('month', start_at)::DATE AS month, count(*) AS appointments, avg(days) AS mean_days,
       quantile_cont(days, 0.25) AS p25_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.75) AS p75_days, quantile_cont(days, 0.9) AS p90_days,
       avg((date_trunc('week', booked_at) = date_trunc('week', start_at))::INT) AS same_week_share
FROM (SELECT *, (start_at::DATE - booked_at::DATE)::DOUBLE AS days FROM appointments)
WHERE days >= 0
GROUP BY ALL
