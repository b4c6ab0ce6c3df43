SELECT
    table_name,
    column_name,
    id AS orphan_value,
    CASE
        WHEN coalesce(trim(id, ' '), '') = '' THEN 'missing'
        WHEN found_trimmed THEN 'padding'
        ELSE 'unknown'
    END AS cause,
    count(*) AS row_count
FROM foreign_key_values
WHERE NOT found
GROUP BY ALL
