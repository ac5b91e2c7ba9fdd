-- The newest version of each appointment, unless that is a deletion.
WITH winners AS (
    SELECT DISTINCT ON (appointment_id) *
    FROM (FROM appointments UNION ALL BY NAME FROM appointment_updates)
    ORDER BY updated_at DESC, update_id DESC NULLS LAST
)
SELECT * EXCLUDE (update_id),
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN appointment_id IN (SELECT appointment_id FROM appointments) THEN 'updated'
                ELSE 'inserted' END AS action
FROM winners
WHERE status IS DISTINCT FROM 'deleted'
