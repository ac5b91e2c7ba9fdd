-- The typed service summaries of the exports.
-- uses: export_cells
SELECT file_name, row_no,
       max(cell) FILTER (heading = 'Services/Classes') AS service_name,
       max(whole) FILTER (heading = 'No of Appointments/Classes') AS n_appointments,
       max(whole) FILTER (heading = 'No of Attendees') AS n_attendees,
       max(amount) FILTER (heading = 'Service Sale') AS service_sales,
       max(amount) FILTER (heading = 'Service Add-on Sale') AS addon_sales,
       max(amount) FILTER (heading = 'Cost To Business') AS cost_to_business,
       max(amount) FILTER (heading = 'Average Sale') AS avg_sale
FROM export_cells
WHERE kind = 'services'
GROUP BY file_name, row_no
