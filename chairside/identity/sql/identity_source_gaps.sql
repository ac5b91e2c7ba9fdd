-- Clients counted by the sources that they occur in.
WITH mapped AS (SELECT pseudo_id AS client_id FROM identity_map WHERE entity = 'client'),
ids AS (
    FROM mapped
    UNION SELECT client_id FROM raw_transactions
    UNION SELECT client_id FROM raw_customers
    UNION SELECT client_id FROM raw_cancellations
), flagged AS (
    SELECT (client_id IN (FROM mapped)) IS TRUE AS in_map,
           (client_id IN (SELECT client_id FROM raw_transactions)) IS TRUE AS in_transactions,
           (client_id IN (SELECT client_id FROM raw_customers)) IS TRUE AS in_customers,
           (client_id IN (SELECT client_id FROM raw_cancellations)) IS TRUE AS in_cancellations
    FROM ids
    WHERE client_id IS NOT NULL
)
SELECT *, count(*) AS clients FROM flagged GROUP BY ALL
