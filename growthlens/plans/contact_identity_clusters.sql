-- Connected components of contacts linked by shared e-mail or phone keys (reachability).
, keys AS (
    SELECT contact_id, 'e:' || nullif(lower(trim(email)), '') AS k FROM w_contacts
    UNION SELECT contact_id, 'p:' || CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 8
        THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) END FROM w_contacts
),
edges AS (SELECT DISTINCT a.contact_id AS a, b.contact_id AS b FROM keys a JOIN keys b ON a.k = b.k WHERE a.k IS NOT NULL),
reach(a, b) AS (
    SELECT a, b FROM edges
    UNION
    SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
),
lab AS (SELECT c.contact_id, least(c.contact_id, coalesce(min(r.b), c.contact_id)) AS cluster_id FROM w_contacts c LEFT JOIN reach r ON r.a = c.contact_id GROUP BY c.contact_id)
SELECT contact_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab
