WITH RECURSIVE claims AS (
    SELECT DISTINCT
        trim(customer_id, ' ') AS record,
        nullif(trim(customer_unique_id, ' '), '') AS person
    FROM raw_customers
    WHERE trim(customer_id, ' ') <> ''
), links AS (
    SELECT DISTINCT one.person, other.person AS linked
    FROM claims AS one
    JOIN claims AS other USING (record)
    WHERE one.person IS NOT NULL AND other.person IS NOT NULL
), chains AS (
    SELECT person, linked FROM links
    UNION
    SELECT chains.person, links.linked FROM chains JOIN links ON links.person = chains.linked
), members AS (
    SELECT record, coalesce('person ' || min(linked), 'record ' || record) AS component
    FROM claims
    LEFT JOIN chains USING (person)
    GROUP BY record
), sizes AS (
    SELECT
        component,
        min(record) AS group_id,
        count(DISTINCT record) AS record_count,
        count(DISTINCT person) AS person_id_count
    FROM members
    JOIN claims USING (record)
    GROUP BY component
)
SELECT record AS customer_id, group_id, record_count, person_id_count
FROM members
JOIN sizes USING (component)
