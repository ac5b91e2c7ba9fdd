-- Each export checked against its layout.
-- uses: export_headers
SELECT file_name, kind, header_row,
       (SELECT count(*) FROM report_rows AS r WHERE r.file_name = h.file_name AND r.row_no > h.header_row) AS data_rows,
       missing_headings,
       len([name FOR name IN headings IF name IS NOT NULL AND NOT list_contains(needed, name)]) AS dropped_columns,
       len(missing_headings) = 0 AS accepted
FROM export_headers AS h
