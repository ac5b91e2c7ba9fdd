-- Per file, the first of the top forty rows with three cells that contain a keyword.
WITH scored AS (
    SELECT file_name, row_no,
           len([cell FOR cell IN cells IF regexp_matches(lower(cell), 'checkout|transaction|customer|service|qty')])
               AS n
    FROM report_rows
)
SELECT file_name, min(row_no) FILTER (row_no BETWEEN 0 AND 39 AND n >= 3) AS header_row,
       arg_min(n, row_no) FILTER (row_no BETWEEN 0 AND 39 AND n >= 3) AS hits
FROM scored
GROUP BY file_name
