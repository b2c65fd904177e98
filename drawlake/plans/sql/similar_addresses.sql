-- uses: entries
WITH addresses AS (
    SELECT DISTINCT
        shipping_doc ->> '$.address.postalCode' AS postal_code,
        translate(
            regexp_replace(shipping_doc ->> '$.address.address1', '[^A-Za-z0-9\x80-\x{10FFFF}]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS address
    FROM entries
),
shingled AS (
    SELECT *, list_distinct([substr(address, start, 3) FOR start IN range(1, length(address) - 1)]) AS grams
    FROM addresses
    WHERE length(address) >= 3
)
SELECT
    postal_code,
    a.address AS address_a,
    b.address AS address_b,
    len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM shingled AS a
JOIN shingled AS b USING (postal_code)
WHERE a.address < b.address AND similarity >= 0.6
