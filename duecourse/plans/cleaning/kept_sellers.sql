-- The raw row that stands for each seller.
SELECT DISTINCT ON (trim(seller_id, ' ')) *
FROM raw_sellers AS whole_row
WHERE trim(seller_id, ' ') <> ''
ORDER BY whole_row
