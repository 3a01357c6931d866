-- Product name and serial number of every field-replaceable unit, one row per unit and attribute.
WITH units AS (
    SELECT enm, ne, ldn, attrs['productName'] AS product_name, attrs['serialNumber'] AS serial_number
    FROM mo_snapshot WHERE mo_class = 'FieldReplaceableUnit'
)
SELECT enm, ne, ldn, 'productName' AS attribute, max(product_name) AS value FROM units GROUP BY enm, ne, ldn
UNION ALL
SELECT enm, ne, ldn, 'serialNumber' AS attribute, max(serial_number) AS value FROM units GROUP BY enm, ne, ldn
