WITH judged AS (
    SELECT
        raw.table_name,
        record_id,
        record_number,
        CASE
            WHEN NOT has_key THEN 'invalid_key'
            WHEN raw_cells IS NULL THEN 'superseded'
            ELSE 'exact_repeat'
        END AS reason
    FROM raw_records AS raw
    LEFT JOIN kept_records AS kept
        ON kept.table_name = raw.table_name AND raw_cells IS NOT DISTINCT FROM cells
)
SELECT *, count(*) - (reason = 'exact_repeat')::INTEGER AS row_count
FROM judged
GROUP BY table_name, record_id, record_number, reason
HAVING row_count > 0
