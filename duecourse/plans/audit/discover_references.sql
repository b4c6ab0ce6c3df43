WITH counted AS (
    SELECT
        table_name, column_name, data_type = 'string' AS is_text, trim(cell, ' ') AS value,
        count(*) AS occurrences
    FROM source_cells
    WHERE data_type IN ('string', 'tinyint', 'smallint', 'int', 'bigint') AND value <> ''
    GROUP BY ALL
), measured AS (
    SELECT *, sum(occurrences) OVER whole AS size, count(*) OVER whole AS distinct_values
    FROM counted
    WINDOW whole AS (PARTITION BY table_name, column_name)
)
SELECT
    child.table_name AS child_table,
    child.column_name AS child_column,
    parent.table_name AS parent_table,
    parent.column_name AS parent_column,
    child.size::BIGINT AS child_values,
    sum(child.occurrences)::BIGINT AS matched_values,
    parent.size::BIGINT AS parent_values,
    parent.distinct_values AS parent_distinct,
    sum(child.occurrences) / any_value(child.size) AS containment
FROM measured AS child
JOIN measured AS parent USING (is_text, value)
WHERE child.table_name <> parent.table_name AND parent.distinct_values >= 0.9 * parent.size
GROUP BY ALL
HAVING matched_values >= 0.9 * child_values
