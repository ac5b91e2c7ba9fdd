-- The date cells of the accepted exports.
-- uses: export_cells
SELECT file_name, row_no, heading, parsed, filled AND parsed IS NULL AS unreadable
FROM export_cells
WHERE heading IN ('Checkout Date', 'Appointment Date', 'Customer Since', 'Last Visit', 'Status Changed Date')
