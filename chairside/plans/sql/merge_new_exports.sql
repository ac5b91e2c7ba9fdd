-- The stored sale lines with each exported ticket replaced by its latest export.
-- uses: ingest_transactions, extend_identity_map
WITH stable AS (
    SELECT fresh.pseudo_id AS fresh_id, kept.pseudo_id AS kept_id
    FROM build_identity_map AS fresh JOIN extend_identity_map AS kept USING (entity, name_key)
), winning AS (
    FROM ingest_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY file_name = max(file_name) OVER (PARTITION BY transaction_id)
)
SELECT * FROM raw_transactions ANTI JOIN winning USING (transaction_id)
UNION ALL BY NAME
SELECT winning.* EXCLUDE (file_name, row_no, client_id, stylist_id), client.kept_id AS client_id,
       stylist.kept_id AS stylist_id, DATE '2026-09-01' AS load_date
FROM winning
LEFT JOIN stable AS client ON client.fresh_id = winning.client_id
LEFT JOIN stable AS stylist ON stylist.fresh_id = winning.stylist_id
