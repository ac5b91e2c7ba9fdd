-- Revenue per service from the sale lines against the service summaries.
-- uses: service_lines
WITH lines AS (SELECT item AS service_name, sum(ifnull(price, 0))::DECIMAL(18, 2) AS computed
    FROM service_lines GROUP BY ALL),
summaries AS (
    SELECT service_name, (sum(ifnull(service_sales, 0)) + sum(ifnull(addon_sales, 0)))::DECIMAL(18, 2) AS reported
    FROM raw_services
    GROUP BY ALL
)
SELECT service_name, computed, reported, (computed - reported)::DECIMAL(18, 2) AS difference,
       CASE WHEN computed IS NULL THEN 'summary_only' WHEN reported IS NULL THEN 'lines_only'
            WHEN abs(difference) <= 0.01 * abs(reported) THEN 'match' ELSE 'mismatch' END AS verdict
FROM lines FULL JOIN summaries USING (service_name)
WHERE service_name IS NOT NULL
