WITH compared AS (
    SELECT *, raw_cells[position] AS was, clean_cells[position] AS became
    FROM source_columns
    LEFT JOIN kept_records USING (table_name)
    WHERE table_name IN (SELECT table_name FROM source_readiness)
)
SELECT
    table_name,
    column_name,
    count(raw_cells) AS kept_rows,
    count(*) FILTER (was <> became AND data_type = 'string') AS rewritten,
    count(*) FILTER (was IS NOT NULL AND became IS NULL) AS nulled,
    count(*) FILTER (was IS NULL AND became IS NOT NULL) AS imputed,
    count(*) FILTER (was <> became AND data_type <> 'string') AS floored
FROM compared
GROUP BY ALL
