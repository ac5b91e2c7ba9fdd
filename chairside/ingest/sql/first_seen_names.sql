-- Each name of the accepted exports with its position in first-seen order.
-- uses: export_cells
WITH firsts AS (
    SELECT DISTINCT ON (entity, name_key) entity, name_key, kind_no, file_name, row_no
    FROM export_cells
    WHERE entity IS NOT NULL AND name_key IS NOT NULL
    ORDER BY kind_no, file_name, row_no
)
SELECT entity, name_key, row_number() OVER (PARTITION BY entity ORDER BY kind_no, file_name, row_no) AS seen_no
FROM firsts
