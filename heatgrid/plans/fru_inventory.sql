-- Baseband and radio units with site, node and product data, for the run date 20261115.
WITH units AS (
    SELECT enm, ne, ldn,
        max(attrs['productionDate']) AS production_date, max(attrs['productName']) AS product_name,
        max(attrs['productNumber']) AS product_number, max(attrs['productRevision']) AS product_revision,
        max(attrs['serialNumber']) AS serial_number
    FROM mo_snapshot
    WHERE mo_class = 'FieldReplaceableUnit'
      AND regexp_matches(split_part(ldn, ',', len(string_split(ldn, ','))), '^FieldReplaceableUnit=(BB|RRU)')
    GROUP BY enm, ne, ldn
),
nodes AS (
    SELECT enm, ne, max(attrs['siteLocation']) AS site, max(attrs['network']) AS network
    FROM mo_snapshot WHERE mo_class = 'ManagedElement' GROUP BY enm, ne
)
SELECT u.enm, u.ne, n.site, n.network, '20261115' AS date,
       split_part(u.ldn, ',', len(string_split(u.ldn, ','))) AS rdn,
       u.production_date, u.product_name, u.product_number, u.product_revision, u.serial_number
FROM units u LEFT JOIN nodes n ON u.enm = n.enm AND u.ne = n.ne
