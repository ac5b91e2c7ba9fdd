-- Per file, the first of the top fifteen rows that leaves at most a fifth of the columns unnamed.
WITH candidates AS (
    SELECT top.file_name, top.row_no, max(len(below.cells)) AS width,
           any_value(len([cell FOR cell IN top.cells IF regexp_matches(cell, '[^\t-\r\x{85}\pZ]')])) AS named
    FROM report_rows AS top
    JOIN report_rows AS below ON below.file_name = top.file_name AND below.row_no BETWEEN top.row_no AND top.row_no + 5
    WHERE top.row_no BETWEEN 0 AND 14
    GROUP BY 1, 2
), chosen AS (
    SELECT DISTINCT ON (file_name) file_name, row_no AS header_row, width, width - named AS unnamed
    FROM candidates
    WHERE named > 0 AND 5 * (width - named) <= width
    ORDER BY file_name, row_no
)
SELECT * FROM (SELECT DISTINCT file_name FROM report_rows) LEFT JOIN chosen USING (file_name)
