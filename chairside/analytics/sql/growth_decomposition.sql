-- Each year's change in service revenue as volume, mix and price.
-- uses: service_lines
WITH lines AS (SELECT year(visit_date) AS yr, item, price FROM service_lines WHERE price IS NOT NULL),
item_prices AS (SELECT yr, item, avg(price) AS mean_price FROM lines GROUP BY ALL),
years AS (
    SELECT lines.yr, count(*) AS units, sum(price) AS revenue, fsum(ifnull(mean_price, price)) AS revalued
    FROM lines LEFT JOIN item_prices AS p ON p.yr = lines.yr - 1 AND p.item IS NOT DISTINCT FROM lines.item
    GROUP BY ALL
)
SELECT this.yr, earlier.revenue::DECIMAL(18, 2) AS prior_revenue, this.revenue::DECIMAL(18, 2) AS revenue,
       (this.units - earlier.units) * (earlier.revenue / earlier.units) AS volume_effect,
       this.revalued - this.units * (earlier.revenue / earlier.units) AS mix_effect,
       this.revenue - this.revalued AS price_effect
FROM years AS this JOIN years AS earlier ON earlier.yr = this.yr - 1
