-- The typed, pseudonymized sale lines of the exports.
-- uses: export_cells, build_identity_map
SELECT file_name, row_no,
       max(parsed) FILTER (heading = 'Checkout Date') AS checkout_date,
       max(cell) FILTER (heading = 'Transaction ID') AS transaction_id,
       max(parsed) FILTER (heading = 'Appointment Date') AS appointment_date,
       max(cell) FILTER (heading = 'Service/Product/GC/Package/Membership/Class') AS item,
       max(cell) FILTER (heading = 'Transaction Type') AS transaction_type,
       max(cell) FILTER (heading = 'Source') AS source,
       max(whole) FILTER (heading = 'Qty') AS qty,
       max(amount) FILTER (heading = 'Price') AS price,
       max(amount) FILTER (heading = 'Tax') AS tax,
       max(amount) FILTER (heading = 'Tip') AS tip,
       max(amount) FILTER (heading = 'Disc') AS discount,
       max(amount) FILTER (heading = 'Amt Paid') AS amount_paid,
       max(pseudo_id) FILTER (entity = 'client') AS client_id,
       max(pseudo_id) FILTER (entity = 'stylist') AS stylist_id
FROM export_cells LEFT JOIN build_identity_map USING (entity, name_key)
WHERE kind = 'transactions'
GROUP BY file_name, row_no
HAVING checkout_date IS NOT NULL
