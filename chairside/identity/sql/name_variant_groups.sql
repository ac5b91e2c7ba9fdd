-- Clients grouped by chains of single edits, found by comparing all pairs. Suits small maps only.
-- Two names are one edit apart if their common start and end leave at most one character of the longer one.
WITH RECURSIVE clients AS (SELECT pseudo_id, name_key FROM identity_map WHERE entity = 'client'),
near AS MATERIALIZED (
    SELECT a.pseudo_id AS one, b.pseudo_id AS other, a.name_key AS x, b.name_key AS y,
           greatest(length(a.name_key), length(b.name_key)) AS longer
    FROM clients AS a JOIN clients AS b
        ON a.name_key <> b.name_key AND abs(length(a.name_key) - length(b.name_key)) <= 1
        AND (left(a.name_key, 2) = left(b.name_key, 2) OR right(a.name_key, 2) = right(b.name_key, 2)
             OR length(a.name_key) < 6)
), links AS MATERIALIZED (
    SELECT one, other FROM near
    WHERE len([n FOR n IN range(longer)
        IF left(x, n) = left(y, n) AND right(x, longer - n - 1) = right(y, longer - n - 1)]) > 0
), reach (client_id, member) AS (
    SELECT pseudo_id, pseudo_id FROM clients
    UNION
    SELECT client_id, other FROM reach JOIN links ON member = one
)
SELECT client_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY client_id
