-- A fresh identity map.
-- uses: first_seen_names
SELECT entity, name_key, printf('%s_%04d', entity, seen_no) AS pseudo_id FROM first_seen_names
