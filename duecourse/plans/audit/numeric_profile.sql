-- The deviation is taken around the minimum, as DuckDB's loses digits on large, close numbers.
WITH numbers AS (
    SELECT
        *,
        try_cast(cell AS DOUBLE) AS number,
        number - min(number) OVER (PARTITION BY table_name, column_name) AS above_minimum
    FROM source_cells
    WHERE data_type IN ('int', 'bigint', 'double') OR data_type LIKE 'decimal%'
)
SELECT
    table_name,
    column_name,
    count(number) AS value_count,
    count(*) FILTER (stored AND number IS NULL) AS null_count,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS avg_value,
    stddev_samp(above_minimum) AS stddev_value,
    median(number) AS median_value
FROM numbers
GROUP BY ALL
