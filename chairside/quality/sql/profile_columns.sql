-- The type and fullness of every column of the four raw tables.
WITH filled (table_name, n_rows, column_name, n_filled) AS (
    FROM (SELECT 'raw_transactions' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_transactions)
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL FROM (SELECT 'raw_customers' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_customers)
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL FROM (SELECT 'raw_cancellations' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_cancellations)
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL FROM (SELECT 'raw_services' AS t, count(*) AS n, count(COLUMNS(*)) FROM raw_services)
        UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
), types (table_name, column_name, column_type) AS (
    SELECT 'raw_transactions', column_name, column_type FROM (DESCRIBE raw_transactions)
    UNION ALL SELECT 'raw_customers', column_name, column_type FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_cancellations', column_name, column_type FROM (DESCRIBE raw_cancellations)
    UNION ALL SELECT 'raw_services', column_name, column_type FROM (DESCRIBE raw_services)
)
SELECT table_name, column_name,
       replace(replace(lower(column_type), 'varchar', 'string'), 'timestamp', 'timestamp_ntz') AS data_type,
       n_rows, count(*) OVER (PARTITION BY table_name) AS n_columns, n_filled,
       round_even(100 * n_filled / nullif(n_rows, 0), 0)::BIGINT AS pct_filled
FROM filled JOIN types USING (table_name, column_name)
