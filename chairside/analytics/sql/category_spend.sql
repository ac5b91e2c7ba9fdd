-- Mean spend per visit of each category, against that of cuts.
-- uses: visit_categories
SELECT primary_category, count(*) AS visits, avg(revenue) AS mean_spend,
       avg(revenue) / (SELECT nullif(avg(revenue), 0)
           FROM visit_categories WHERE primary_category = 'cut') AS ratio_to_cut
FROM visit_categories
GROUP BY primary_category
