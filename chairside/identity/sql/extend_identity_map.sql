-- The stored identity map and the exported names that it lacks.
-- uses: first_seen_names
WITH highest AS (
    SELECT entity, max(TRY_CAST(regexp_extract(pseudo_id, '\d+$') AS BIGINT)) AS number
    FROM identity_map GROUP BY entity
)
SELECT entity, name_key, pseudo_id, false AS is_new FROM identity_map
UNION ALL
SELECT entity, name_key,
       printf('%s_%04d', entity, ifnull(number, 0) + row_number() OVER (PARTITION BY entity ORDER BY seen_no)), true
FROM first_seen_names ANTI JOIN identity_map USING (entity, name_key) LEFT JOIN highest USING (entity)
