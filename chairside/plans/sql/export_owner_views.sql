-- The four owner-only views, one row per figure.
-- uses: utilization_heatmap, stylist_scorecard, stylist_productivity, redirection
SELECT 'utilization_heatmap' AS tab, stylist_id, iso_weekday || '-' || hour_of_day AS label,
       unnest(['available_minutes', 'booked_minutes', 'utilization']) AS metric,
       unnest([available_minutes, booked_minutes, utilization]::DOUBLE[]) AS value
FROM utilization_heatmap
UNION ALL
SELECT 'stylist_scorecard', stylist_id, 'all',
       unnest(['appointments', 'request_rate', 'return_rate', 'rebook_rate', 'revenue_per_hour', 'overdue_clients']),
       unnest([appointments, request_rate, return_rate, rebook_rate, revenue_per_hour, overdue_clients]::DOUBLE[])
FROM stylist_scorecard
UNION ALL
SELECT 'stylist_productivity', stylist_id, service_name,
       unnest(['appointments', 'revenue', 'booked_hours', 'revenue_share', 'stylist_revenue_per_hour']),
       unnest([appointments, revenue, booked_hours, revenue_share, stylist_revenue_per_hour]::DOUBLE[])
FROM stylist_productivity
UNION ALL
SELECT 'redirection', requested_stylist_id, 'all', unnest(['cases', 'waited', 'saw_another', 'lapsed']),
       unnest([cases, waited, saw_another, lapsed]::DOUBLE[])
FROM redirection
