SELECT
    table_name,
    column_name,
    position,
    data_type,
    count(*) FILTER (stored) AS row_count,
    count(*) FILTER (stored AND cell IS NULL) AS null_count,
    CASE WHEN data_type = 'string'
        THEN count(*) FILTER (regexp_full_match(cell, '[ \t\n\v\f\r]*'))
    END AS blank_count
FROM source_cells
GROUP BY table_name, column_name, position, data_type
