-- The overview of the five dashboard tabs.
-- uses: monthly_revenue, cohort_retention, service_cycles, category_mix_monthly, export_outreach_list
SELECT 'monthly_revenue' AS tab, month AS period, NULL::VARCHAR AS label, visits AS n, service_revenue::DOUBLE AS figure
FROM monthly_revenue
UNION ALL SELECT 'cohort_retention', cohort_quarter, NULL, new_clients, pct_returned_90d FROM cohort_retention
UNION ALL SELECT 'service_cycles', NULL, primary_category, visits, median_days_to_next FROM service_cycles
UNION ALL SELECT 'category_mix_monthly', month, primary_category, visits, revenue FROM category_mix_monthly
UNION ALL SELECT 'outreach', NULL, client_name, n_visits, lifetime_revenue FROM export_outreach_list
