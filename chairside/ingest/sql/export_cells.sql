-- Every needed cell of the accepted exports, read in each way that a column may call for.
-- uses: export_headers
WITH picked AS (
    SELECT file_name, kind_no, kind, row_no, heading, cells[list_position(headings, heading)] AS cell
    FROM (SELECT *, unnest(needed) AS heading FROM export_headers WHERE len(missing_headings) = 0)
    JOIN report_rows USING (file_name)
    WHERE row_no > header_row
), cleaned AS (
    SELECT *, regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
           regexp_replace(regexp_replace(translate(cell, '$,', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'),
                          '^\((.*)\)$', '-\1') AS number,
           trim(regexp_replace(lower(cell), '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS spaced
    FROM picked
)
SELECT file_name, kind_no, kind, row_no, heading, cell, (trimmed <> '') IS TRUE AS filled,
       if(regexp_full_match(trimmed, '[+-]?\d+'), TRY_CAST(trimmed AS BIGINT), NULL) AS whole,
       if(regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), TRY_CAST(number AS DECIMAL(18, 2)), NULL)
           AS amount,
       CASE WHEN regexp_full_match(trimmed, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d [AaPp][Mm])?')
                THEN try_strptime(upper(trimmed), ['%m/%d/%Y %I:%M %p', '%m/%d/%Y'])
            WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                THEN try_strptime(trimmed, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END AS parsed,
       if(spaced IN ('', 'nan', 'none'), NULL, spaced) AS name_key,
       CASE WHEN heading IN ('Customer', 'Name') THEN 'client'
            WHEN heading IN ('Sold By', 'Service Provider') THEN 'stylist' END AS entity
FROM cleaned
