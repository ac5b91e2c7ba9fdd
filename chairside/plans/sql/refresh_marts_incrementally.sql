-- The retention mart over all loads, with what the latest load changed.
-- uses: client_retention
WITH lines AS (
    SELECT client_id, ifnull(appointment_date, checkout_date)::DATE AS day,
           load_date = (SELECT max(load_date) FROM raw_transactions) AS is_latest
    FROM raw_transactions
    WHERE transaction_type IN ('Services', 'Service Add-on')
), effects AS (
    SELECT client_id, count(DISTINCT day) FILTER (NOT is_latest) AS visits_before, bool_or(is_latest) AS is_touched
    FROM lines
    GROUP BY client_id
)
SELECT client_retention.*, n_visits - visits_before AS visits_added,
       CASE WHEN visits_before = 0 THEN 'new' WHEN is_touched THEN 'touched' ELSE 'untouched' END AS change
FROM client_retention JOIN effects USING (client_id)
