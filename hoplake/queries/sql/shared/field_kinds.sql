-- include: files
, field_values AS (
    SELECT run_date, entry.key AS field,
        CASE entry.type
            WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
        END AS kind
    FROM file_items, json_each(item) AS entry
    WHERE is_current
),
field_kinds AS (
    SELECT run_date, field, count(*) AS n_present, count(*) - count(kind) AS n_null,
        coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds,
        CASE WHEN count(DISTINCT kind) = 1 THEN min(kind) ELSE 'string' END AS inferred_kind
    FROM field_values
    GROUP BY ALL
)
