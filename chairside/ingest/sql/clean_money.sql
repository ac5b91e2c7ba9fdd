-- The money cells of the accepted exports.
-- uses: export_cells
SELECT file_name, row_no, heading, amount, filled AND amount IS NULL AS unreadable
FROM export_cells
WHERE heading IN ('Price', 'Tax', 'Tip', 'Disc', 'Amt Paid', 'Amount Paid',
                  'Service Sale', 'Service Add-on Sale', 'Cost To Business', 'Average Sale')
