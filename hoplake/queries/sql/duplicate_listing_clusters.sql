WITH RECURSIVE
-- include: latest
, contacts AS (
    SELECT id, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM latest WHERE length(contact) >= 7
    UNION ALL
    SELECT id, 'website', lower(trim(website_url, ' ')) AS contact FROM latest WHERE contact <> ''
),
links AS (
    SELECT DISTINCT a.id AS here, b.id AS there FROM contacts a JOIN contacts b USING (kind, contact)
),
reachable(id, other) AS (
    SELECT id, id FROM latest
    UNION
    SELECT id, there FROM reachable JOIN links ON here = other
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY id
