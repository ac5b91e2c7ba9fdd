-- The outreach list with title-cased names.
-- uses: overdue_regulars
WITH names AS (
    SELECT entity, pseudo_id, array_to_string([
        if(regexp_matches(name_key[i - 1], '\pL'), lower(name_key[i]), upper(name_key[i]))
            FOR i IN range(1, length(name_key) + 1)
    ], '') AS name
    FROM identity_map
)
SELECT client.name AS client_name, stylist.name AS stylist_name, n_visits, last_visit, days_since_last,
       typical_gap_days,
       lifetime_revenue
FROM overdue_regulars
LEFT JOIN names AS client ON client.entity = 'client' AND client.pseudo_id = client_id
LEFT JOIN names AS stylist ON stylist.entity = 'stylist' AND stylist.pseudo_id = last_stylist
