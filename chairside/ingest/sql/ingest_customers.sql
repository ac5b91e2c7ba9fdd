-- The typed, pseudonymized customer rows of the exports.
-- uses: export_cells, build_identity_map
SELECT file_name, row_no, max(pseudo_id) AS client_id,
       max(parsed) FILTER (heading = 'Customer Since') AS customer_since,
       max(parsed) FILTER (heading = 'Last Visit') AS last_visit,
       max(cell) FILTER (heading = 'Gender') AS gender,
       max(cell) FILTER (heading = 'Online Booking') AS online_booking,
       max(whole) FILTER (heading = 'App. Booked') AS appts_booked,
       max(whole) FILTER (heading = 'Check-Ins') AS check_ins,
       max(amount) FILTER (heading = 'Amount Paid') AS lifetime_paid,
       max(cell) FILTER (heading = 'No Shows/Cancel') AS no_shows_cancels
FROM export_cells LEFT JOIN build_identity_map USING (entity, name_key)
WHERE kind = 'customers'
GROUP BY file_name, row_no
