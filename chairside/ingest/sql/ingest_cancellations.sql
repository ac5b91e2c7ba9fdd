-- The typed, pseudonymized cancellations of the exports.
-- uses: export_cells, build_identity_map
SELECT file_name, row_no,
       max(pseudo_id) FILTER (entity = 'client') AS client_id,
       max(pseudo_id) FILTER (entity = 'stylist') AS stylist_id,
       max(parsed) FILTER (heading = 'Appointment Date') AS appointment_date,
       max(cell) FILTER (heading = 'Status') AS status,
       max(parsed) FILTER (heading = 'Status Changed Date') AS status_changed_date,
       max(cell) FILTER (heading = 'Service Name') AS service_name
FROM export_cells LEFT JOIN build_identity_map USING (entity, name_key)
WHERE kind = 'cancellations'
GROUP BY file_name, row_no
