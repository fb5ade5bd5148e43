WITH
-- include: latest
, names AS (
    SELECT id, city, state_province, lower(name) AS text,
        list_distinct(list_transform(range(1, length(text) - 1), lambda i: substr(text, i, 3))) AS grams
    FROM latest
    WHERE city <> '' AND state_province <> '' AND length(name) >= 3
)
SELECT a.id AS id_a, b.id AS id_b,
    len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM names a JOIN names b USING (city, state_province)
WHERE a.id < b.id AND similarity >= 0.7
