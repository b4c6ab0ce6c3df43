WITH messages AS (
    SELECT update_id, updated_at, nullif(trim(order_id, ' '), '') AS id, count(*) AS copies
    FROM raw_order_updates
    GROUP BY ALL
), judged AS (
    SELECT
        *,
        EXISTS (FROM clean_orders WHERE order_id = this.id) AS known,
        EXISTS (
            FROM messages
            WHERE id = this.id AND update_id < this.update_id AND updated_at > this.updated_at
        ) AS overtaken
    FROM messages AS this
)
SELECT
    updated_at::DATE AS update_date,
    count(*) AS messages,
    sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (id IS NULL) AS without_order_id,
    count(id) FILTER (NOT known) AS unknown_order,
    count(*) FILTER (overtaken) AS stale
FROM judged
GROUP BY ALL
