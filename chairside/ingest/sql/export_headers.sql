-- Each file of a known kind with its header row, its headings and the headings that it needs.
-- uses: header_by_keywords
WITH layouts (kind_no, kind, pattern, needed) AS (VALUES
    (1, 'transactions', 'TransactionList*.xlsx',
     ['Checkout Date', 'Transaction ID', 'Appointment Date', 'Customer', 'Service/Product/GC/Package/Membership/Class',
      'Transaction Type', 'Sold By', 'Source', 'Qty', 'Price', 'Tax', 'Tip', 'Disc', 'Amt Paid']),
    (2, 'customers', 'Customers_*.xlsx',
     ['Name', 'Customer Since', 'Last Visit', 'Gender', 'Online Booking', 'App. Booked', 'Check-Ins', 'Amount Paid',
      'No Shows/Cancel']),
    (3, 'cancellations', 'Cancellation*.xlsx',
     ['Customer', 'Service Provider', 'Appointment Date', 'Status', 'Status Changed Date', 'Service Name']),
    (4, 'services', 'Services_Classes*.xlsx',
     ['Services/Classes', 'No of Appointments/Classes', 'No of Attendees', 'Service Sale', 'Service Add-on Sale',
      'Cost To Business', 'Average Sale'])
)
SELECT files.file_name, kind_no, kind, needed, header.row_no AS header_row, ifnull(header.cells, []) AS headings,
       list_sort([name FOR name IN needed IF NOT list_contains(ifnull(header.cells, []), name)]) AS missing_headings
FROM header_by_keywords AS files
JOIN layouts ON files.file_name GLOB pattern
LEFT JOIN report_rows AS header
    ON header.file_name = files.file_name AND header.row_no = if(kind = 'transactions', files.header_row, 5)
