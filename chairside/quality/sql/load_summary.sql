-- The size of each raw table, and the names mapped per entity.
-- uses: profile_columns
SELECT DISTINCT table_name AS subject, n_rows, n_columns FROM profile_columns
UNION ALL
SELECT entity || ' names', count(*), NULL FROM identity_map GROUP BY entity
